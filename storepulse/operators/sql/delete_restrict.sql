-- Old customers with orders and inactive products on order lines cannot be deleted.
SELECT 'customers' AS table_name, customer_id AS key_value FROM customers
WHERE created_at < TIMESTAMPTZ '2023-02-01 00:00:00+00'
  AND customer_id IN (SELECT customer_id FROM shop_orders WHERE customer_id IS NOT NULL)
UNION
SELECT 'products' AS table_name, product_id AS key_value FROM products
WHERE is_active = false
  AND product_id IN (SELECT product_id FROM order_items WHERE product_id IS NOT NULL)
