-- Revenue and profit per category, April to June 2026 beside the 91 days before.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_status NOT IN ('cancelled', 'refunded')),
l AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT p.category, CAST(o.order_date AT TIME ZONE 'UTC' AS DATE) >= DATE '2026-04-01' AS chosen,
             l.quantity * l.unit_price - l.discount_amount AS total,
             l.quantity * l.unit_price - l.discount_amount - l.quantity * p.cost_price AS profit
      FROM l JOIN o USING (order_id) JOIN products p USING (product_id)
      WHERE CAST(o.order_date AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-12-31' AND DATE '2026-06-30')
SELECT category,
       CAST(coalesce(sum(total) FILTER (chosen), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(profit) FILTER (chosen), 0) AS DECIMAL(38,2)) AS profit,
       CAST(coalesce(sum(total) FILTER (NOT chosen), 0) AS DECIMAL(38,2)) AS previous_revenue,
       CAST(coalesce(sum(profit) FILTER (NOT chosen), 0) AS DECIMAL(38,2)) AS previous_profit
FROM s GROUP BY category
