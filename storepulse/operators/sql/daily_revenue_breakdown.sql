-- Line-based gross, discount and net revenue per UTC day and channel.
WITH counted AS (
  SELECT DISTINCT order_id, order_date, sales_channel FROM shop_orders
  WHERE order_status IS NOT NULL AND order_status NOT IN ('cancelled', 'refunded')
), lines AS (SELECT DISTINCT * FROM order_items)
SELECT CAST(timezone('UTC', c.order_date) AS DATE) AS order_day, c.sales_channel,
       CAST(count(DISTINCT l.order_id) AS BIGINT) AS order_count,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(sum(l.discount_amount) AS DECIMAL(38,2)) AS discount_total,
       CAST(sum(l.quantity * l.unit_price - l.discount_amount) AS DECIMAL(38,2)) AS net_revenue
FROM lines l JOIN counted c USING (order_id)
GROUP BY 1, 2
