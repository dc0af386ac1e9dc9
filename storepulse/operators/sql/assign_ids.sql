-- New feedback ids for distinct feedback requests in arrival order, after the current maximum.
WITH r AS (SELECT DISTINCT request_id, received_at FROM webhook_requests
           WHERE endpoint = 'customer-feedback')
SELECT request_id,
       CAST((SELECT coalesce(max(feedback_id), 0) FROM customer_feedback)
            + row_number() OVER (ORDER BY received_at, request_id) AS BIGINT) AS new_id
FROM r
