-- Rows removed by deleting refunded orders and unreferenced inactive products.
WITH gone_orders AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_status = 'refunded'),
gone_products AS (
  SELECT product_id FROM products WHERE is_active = false
  AND product_id NOT IN (SELECT product_id FROM order_items WHERE product_id IS NOT NULL)
)
SELECT 'shop_orders' AS table_name, order_id AS row_key FROM gone_orders
UNION SELECT 'order_items', order_item_id FROM order_items WHERE order_id IN (SELECT order_id FROM gone_orders)
UNION SELECT 'products', product_id FROM gone_products
UNION SELECT 'inventory', inventory_id FROM inventory WHERE product_id IN (SELECT product_id FROM gone_products)
UNION SELECT 'competitor_prices', competitor_price_id FROM competitor_prices WHERE product_id IN (SELECT product_id FROM gone_products)
