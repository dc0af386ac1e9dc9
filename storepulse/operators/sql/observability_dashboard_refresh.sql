-- Number cards of the pipeline-health dashboard over the whole log.
SELECT CAST(count(*) AS BIGINT) AS total_executions,
       CAST(count(*) FILTER (WHERE execution_status = 'success') AS BIGINT) AS successful_executions,
       CAST(((2 * CAST(count(*) FILTER (WHERE execution_status = 'success') AS HUGEINT) * 10000 + count(*)) // (2 * nullif(count(*), 0))) * 0.01 AS DECIMAL(38,2)) AS success_rate_percent,
       CAST(count(*) FILTER (WHERE execution_status = 'unauthorized') AS BIGINT) AS unauthorized_executions,
       CAST(count(*) FILTER (WHERE execution_status = 'validation_error') AS BIGINT) AS validation_error_executions
FROM workflow_execution_logs
