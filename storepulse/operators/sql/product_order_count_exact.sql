-- Exact distinct counted orders per sold known product; the approximate report is tested against it.
WITH counted AS (
  SELECT DISTINCT order_id FROM shop_orders
  WHERE order_status IS NOT NULL AND order_status NOT IN ('cancelled', 'refunded')
)
SELECT i.product_id, CAST(count(DISTINCT i.order_id) AS BIGINT) AS approx_order_count
FROM order_items i JOIN counted c USING (order_id)
WHERE i.product_id IN (SELECT product_id FROM products)
GROUP BY i.product_id
