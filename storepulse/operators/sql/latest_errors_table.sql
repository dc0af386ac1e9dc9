-- Failed executions for the dashboard table, newest first.
SELECT log_id, created_at, event_source, execution_status, response_status_code, customer_id,
       product_id, feedback_type, rating, error_message
FROM workflow_execution_logs
WHERE execution_status IN ('unauthorized', 'validation_error', 'error')
ORDER BY created_at DESC, log_id DESC
