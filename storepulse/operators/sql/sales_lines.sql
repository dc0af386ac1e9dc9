-- One row per distinct line of a counted order and a known product.
WITH counted AS (
  SELECT DISTINCT order_id, order_date FROM shop_orders
  WHERE order_status IS NOT NULL AND order_status NOT IN ('cancelled', 'refunded')
), lines AS (SELECT DISTINCT * FROM order_items)
SELECT l.order_item_id, c.order_date, p.category AS product_category,
       CAST(l.quantity * l.unit_price - l.discount_amount AS DECIMAL(38,2)) AS revenue, l.quantity
FROM lines l JOIN counted c USING (order_id) JOIN products p USING (product_id)
