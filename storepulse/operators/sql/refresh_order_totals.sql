-- Distinct orders with total_amount recomputed from their distinct lines when they have any.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT order_id, sum(quantity * unit_price - discount_amount) AS total, count(*) AS n
      FROM l GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_date, o.order_status, o.sales_channel,
       o.shipping_country, o.shipping_city,
       CAST(CASE WHEN s.n > 0 THEN coalesce(s.total, 0) ELSE o.total_amount END AS DECIMAL(38,2)) AS total_amount,
       o.created_at
FROM o LEFT JOIN s USING (order_id)
