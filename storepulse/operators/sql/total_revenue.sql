-- Sum of stored totals of counted orders.
SELECT CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_revenue
FROM (SELECT DISTINCT * FROM shop_orders
      WHERE order_status IS NOT NULL AND order_status NOT IN ('cancelled', 'refunded'))
