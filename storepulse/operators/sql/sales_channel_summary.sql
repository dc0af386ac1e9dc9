-- Counted orders per sales channel.
WITH counted AS (
  SELECT DISTINCT * FROM shop_orders
  WHERE order_status IS NOT NULL AND order_status NOT IN ('cancelled', 'refunded')
), agg AS (
  SELECT sales_channel, count(*) AS n, sum(total_amount) AS s,
         min(order_date) AS first_d, max(order_date) AS last_d
  FROM counted GROUP BY sales_channel
)
SELECT sales_channel, CAST(n AS BIGINT) AS order_count, CAST(s AS DECIMAL(38,2)) AS gross_revenue,
       CAST(sign(CAST(s * 100 AS HUGEINT)) * ((2 * abs(CAST(s * 100 AS HUGEINT)) + n) // (2 * nullif(n, 0))) * 0.01 AS DECIMAL(38,2)) AS average_order_value,
       first_d AS first_order_date, last_d AS last_order_date
FROM agg
