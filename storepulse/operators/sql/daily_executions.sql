-- Executions per UTC day, source and status, names merged.
SELECT CAST(timezone('UTC', created_at) AS DATE) AS execution_date, event_source,
       execution_status, CAST(count(*) AS BIGINT) AS execution_count
FROM workflow_execution_logs GROUP BY 1, 2, 3
