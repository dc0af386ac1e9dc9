-- Revenue of counted orders per UTC calendar month.
SELECT CAST(date_trunc('month', CAST(timezone('UTC', order_date) AS DATE)) AS DATE) AS month,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_revenue
FROM (SELECT DISTINCT * FROM shop_orders
      WHERE order_status IS NOT NULL AND order_status NOT IN ('cancelled', 'refunded'))
GROUP BY 1 ORDER BY 1
