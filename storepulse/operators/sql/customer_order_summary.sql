-- Every customer with their counted orders.
WITH counted AS (
  SELECT DISTINCT * FROM shop_orders
  WHERE order_status IS NOT NULL AND order_status NOT IN ('cancelled', 'refunded')
), agg AS (
  SELECT customer_id, count(*) AS n, sum(total_amount) AS s,
         min(order_date) AS first_d, max(order_date) AS last_d
  FROM counted GROUP BY customer_id
)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.email, c.country,
       c.city, c.customer_segment, c.marketing_consent,
       CAST(coalesce(a.n, 0) AS BIGINT) AS order_count,
       CAST(coalesce(a.s, 0) AS DECIMAL(38,2)) AS total_spent,
       CAST(sign(CAST(a.s * 100 AS HUGEINT)) * ((2 * abs(CAST(a.s * 100 AS HUGEINT)) + a.n) // (2 * nullif(a.n, 0))) * 0.01 AS DECIMAL(38,2)) AS average_order_value,
       a.first_d AS first_order_date, a.last_d AS last_order_date
FROM customers c LEFT JOIN agg a USING (customer_id)
