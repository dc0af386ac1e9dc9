-- Feedback ids restarted from 1 in (created_at, feedback_id) order.
SELECT CAST(row_number() OVER (ORDER BY created_at, feedback_id) AS BIGINT) AS feedback_id,
       feedback_id AS old_feedback_id, created_at
FROM customer_feedback
