-- The ten newest feedback rows by created_at, ties by id.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, feedback_id DESC) AS INTEGER) AS position, *
FROM customer_feedback ORDER BY created_at DESC, feedback_id DESC LIMIT 10
