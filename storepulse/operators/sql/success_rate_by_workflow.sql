-- Success rate per event source.
SELECT event_source,
       CAST(((2 * CAST(count(*) FILTER (WHERE execution_status = 'success') AS HUGEINT) * 10000 + count(*)) // (2 * nullif(count(*), 0))) * 0.01 AS DECIMAL(38,2)) AS success_rate_percent
FROM workflow_execution_logs GROUP BY event_source
