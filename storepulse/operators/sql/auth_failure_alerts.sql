-- Fifteen-minute UTC windows with three or more unauthorized or invalid requests of one kind per source.
SELECT event_source, execution_status,
       time_bucket(INTERVAL 15 MINUTE, timezone('UTC', created_at)) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, timezone('UTC', created_at)) + INTERVAL 15 MINUTE AS window_end,
       CAST(count(*) AS BIGINT) AS failure_count
FROM workflow_execution_logs
WHERE execution_status IN ('unauthorized', 'validation_error')
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 3
