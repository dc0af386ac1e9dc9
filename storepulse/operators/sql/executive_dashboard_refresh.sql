-- Headline numbers of the executive dashboard.
SELECT (SELECT total_revenue FROM (SELECT CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_revenue
FROM (SELECT DISTINCT * FROM shop_orders
      WHERE order_status IS NOT NULL AND order_status NOT IN ('cancelled', 'refunded')))) AS total_revenue,
       (SELECT total_orders FROM (SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders FROM shop_orders
WHERE order_status IS NOT NULL AND order_status NOT IN ('cancelled', 'refunded'))) AS total_orders,
       (SELECT average_feedback_rating FROM (WITH agg AS (
  SELECT product_id, sum(rating) AS rs, count(rating) AS rn
  FROM customer_feedback WHERE product_id IS NOT NULL GROUP BY product_id
), per_product AS (
  SELECT CAST(sign(CAST(a.rs AS HUGEINT)) * ((2 * abs(CAST(a.rs AS HUGEINT)) * 100 + a.rn) // (2 * nullif(a.rn, 0))) AS HUGEINT) AS cents
  FROM agg a JOIN products p USING (product_id)
), tot AS (
  SELECT sum(cents) AS s, count(cents) AS n FROM per_product
)
SELECT CAST(sign(s) * ((2 * abs(s) + n) // (2 * nullif(n, 0))) * 0.01 AS DECIMAL(38,2)) AS average_feedback_rating FROM tot)) AS average_feedback_rating,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT i.inventory_id, p.product_name, p.category, i.quantity_on_hand, i.reorder_level,
       i.quantity_on_hand <= i.reorder_level AS reorder_needed,
       CASE WHEN i.quantity_on_hand = 0 THEN 'out_of_stock' ELSE 'reorder_now' END AS stock_status,
       i.updated_at
FROM inventory i JOIN products p USING (product_id)
WHERE i.quantity_on_hand = 0 OR i.quantity_on_hand <= i.reorder_level)) AS reorder_alerts
