-- Per known product over distinct lines of counted orders.
WITH counted AS (
  SELECT DISTINCT order_id FROM shop_orders
  WHERE order_status IS NOT NULL AND order_status NOT IN ('cancelled', 'refunded')
), lines AS (
  SELECT DISTINCT i.* FROM order_items i JOIN counted c USING (order_id)
), agg AS (
  SELECT product_id, sum(quantity) AS qty, sum(quantity * unit_price) AS gross,
         sum(discount_amount) AS disc, sum(quantity * unit_price - discount_amount) AS net,
         count(DISTINCT order_id) AS orders, sum(unit_price) AS psum, count(unit_price) AS pn
  FROM lines GROUP BY product_id
)
SELECT p.product_id, p.sku, p.product_name, p.category, p.supplier_name,
       CAST(a.qty AS BIGINT) AS quantity_sold, CAST(a.gross AS DECIMAL(38,2)) AS gross_revenue,
       CAST(a.disc AS DECIMAL(38,2)) AS discount_total, CAST(a.net AS DECIMAL(38,2)) AS net_revenue,
       CAST(a.orders AS BIGINT) AS order_count,
       CAST(sign(CAST(a.psum * 100 AS HUGEINT)) * ((2 * abs(CAST(a.psum * 100 AS HUGEINT)) + a.pn) // (2 * nullif(a.pn, 0))) * 0.01 AS DECIMAL(38,2)) AS average_unit_price
FROM agg a JOIN products p USING (product_id)
