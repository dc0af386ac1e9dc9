-- Executions per UTC day, source, workflow name and status.
SELECT CAST(timezone('UTC', created_at) AS DATE) AS execution_date, event_source, workflow_name,
       execution_status, CAST(count(*) AS BIGINT) AS execution_count
FROM workflow_execution_logs GROUP BY 1, 2, 3, 4 ORDER BY 1, 2, 4
