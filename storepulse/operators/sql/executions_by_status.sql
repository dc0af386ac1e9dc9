-- Executions per source and status, names merged.
SELECT event_source, execution_status, CAST(count(*) AS BIGINT) AS execution_count
FROM workflow_execution_logs GROUP BY 1, 2
