-- The ten newest log rows by created_at, ties by id.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, log_id DESC) AS INTEGER) AS position,
       log_id, created_at, workflow_name, event_source, execution_status, response_status_code,
       error_message
FROM workflow_execution_logs ORDER BY created_at DESC, log_id DESC LIMIT 10
