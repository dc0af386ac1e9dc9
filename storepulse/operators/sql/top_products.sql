-- The five product names with the highest net revenue over counted orders.
WITH counted AS (
  SELECT DISTINCT order_id FROM shop_orders
  WHERE order_status IS NOT NULL AND order_status NOT IN ('cancelled', 'refunded')
), lines AS (
  SELECT DISTINCT i.* FROM order_items i JOIN counted c USING (order_id)
), per_product AS (
  SELECT product_id, sum(quantity * unit_price - discount_amount) AS net FROM lines GROUP BY product_id
), per_name AS (
  SELECT p.product_name, CAST(sum(pp.net) AS DECIMAL(38,2)) AS net_revenue
  FROM per_product pp JOIN products p USING (product_id) GROUP BY p.product_name
)
SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC NULLS LAST, product_name COLLATE "C" ASC) AS INTEGER) AS rank,
       product_name, net_revenue
FROM per_name ORDER BY rank LIMIT 5
