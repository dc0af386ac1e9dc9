-- The orders export as stored, copies and all.
SELECT order_id, customer_id, order_date, order_status, sales_channel, shipping_country,
       shipping_city, total_amount, created_at
FROM shop_orders
