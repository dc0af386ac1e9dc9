-- Executions per source, name and status with the share of the source's rows.
WITH g AS (
  SELECT event_source, workflow_name, execution_status, count(*) AS n
  FROM workflow_execution_logs GROUP BY 1, 2, 3
), t AS (SELECT event_source, sum(n) AS total FROM g GROUP BY 1)
SELECT g.event_source, g.workflow_name, g.execution_status, CAST(g.n AS BIGINT) AS execution_count,
       CAST(((2 * CAST(g.n AS HUGEINT) * 10000 + t.total) // (2 * t.total)) * 0.01 AS DECIMAL(38,2)) AS execution_percent_within_workflow
FROM g JOIN t ON g.event_source IS NOT DISTINCT FROM t.event_source
ORDER BY g.event_source, g.n DESC
