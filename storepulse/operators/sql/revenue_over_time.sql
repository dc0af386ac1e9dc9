-- Revenue of counted orders per UTC day, in date order.
SELECT CAST(timezone('UTC', order_date) AS DATE) AS order_day,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS gross_revenue
FROM (SELECT DISTINCT * FROM shop_orders
      WHERE order_status IS NOT NULL AND order_status NOT IN ('cancelled', 'refunded'))
GROUP BY 1 ORDER BY 1
