-- Revenue of counted orders per sales channel.
SELECT sales_channel, CAST(sum(total_amount) AS DECIMAL(38,2)) AS gross_revenue
FROM (SELECT DISTINCT * FROM shop_orders
      WHERE order_status IS NOT NULL AND order_status NOT IN ('cancelled', 'refunded'))
GROUP BY sales_channel
