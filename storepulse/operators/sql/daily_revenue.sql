-- Counted orders per UTC day: count, sum of stored totals, exact r2 average.
WITH counted AS (
  SELECT DISTINCT * FROM shop_orders
  WHERE order_status IS NOT NULL AND order_status NOT IN ('cancelled', 'refunded')
), per_day AS (
  SELECT CAST(timezone('UTC', order_date) AS DATE) AS order_day,
         count(*) AS n, sum(total_amount) AS s
  FROM counted GROUP BY 1
)
SELECT order_day, CAST(n AS BIGINT) AS order_count, CAST(s AS DECIMAL(38,2)) AS gross_revenue,
       CAST(sign(CAST(s * 100 AS HUGEINT)) * ((2 * abs(CAST(s * 100 AS HUGEINT)) + n) // (2 * nullif(n, 0))) * 0.01 AS DECIMAL(38,2)) AS average_order_value
FROM per_day
