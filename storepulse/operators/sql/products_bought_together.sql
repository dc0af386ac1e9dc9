-- Product pairs within counted orders, with their lift.
WITH b AS (SELECT DISTINCT l.order_id, l.product_id FROM order_items l JOIN shop_orders o USING (order_id)
           WHERE o.order_status NOT IN ('cancelled', 'refunded')),
c AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
p AS (SELECT x.product_id, y.product_id AS other_product_id, count(*) AS order_count
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT p.product_id, p.other_product_id, p.order_count,
       p.order_count * CAST((SELECT count(DISTINCT order_id) FROM b) AS DOUBLE) / (CAST(c.n AS DOUBLE) * d.n) AS lift
FROM p JOIN c ON c.product_id = p.product_id JOIN c d ON d.product_id = p.other_product_id
