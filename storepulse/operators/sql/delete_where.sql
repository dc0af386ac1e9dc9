-- Log rows for which "log_id = 0 OR rating > 5" is false or unknown.
SELECT log_id, execution_status, rating, created_at FROM workflow_execution_logs
WHERE NOT coalesce(log_id = 0 OR rating > 5, false)
