-- Every execution for the dashboard table, newest first.
SELECT log_id, created_at, event_source, execution_status, auth_status, payload_status,
       response_status_code, customer_id, product_id, error_message
FROM workflow_execution_logs ORDER BY created_at DESC, log_id DESC
