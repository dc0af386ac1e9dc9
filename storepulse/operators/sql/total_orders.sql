-- Number of counted orders.
SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders FROM shop_orders
WHERE order_status IS NOT NULL AND order_status NOT IN ('cancelled', 'refunded')
