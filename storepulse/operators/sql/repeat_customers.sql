-- Known customers with two or more counted orders.
WITH counted AS (
  SELECT DISTINCT * FROM shop_orders
  WHERE order_status IS NOT NULL AND order_status NOT IN ('cancelled', 'refunded')
)
SELECT customer_id, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_spent,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM counted WHERE customer_id IN (SELECT customer_id FROM customers)
GROUP BY customer_id HAVING count(*) >= 2
