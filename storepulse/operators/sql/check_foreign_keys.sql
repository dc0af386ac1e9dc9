-- Rows whose non-null reference names no parent row.
SELECT 'shop_orders' AS table_name, 'foreign_key:customer_id' AS rule, CAST(order_id AS VARCHAR) AS row_key FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION
SELECT 'order_items' AS table_name, 'foreign_key:order_id' AS rule, CAST(order_item_id AS VARCHAR) AS row_key FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION
SELECT 'order_items' AS table_name, 'foreign_key:product_id' AS rule, CAST(order_item_id AS VARCHAR) AS row_key FROM order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION
SELECT 'inventory' AS table_name, 'foreign_key:product_id' AS rule, CAST(inventory_id AS VARCHAR) AS row_key FROM inventory WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION
SELECT 'customer_feedback' AS table_name, 'foreign_key:customer_id' AS rule, CAST(feedback_id AS VARCHAR) AS row_key FROM customer_feedback WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION
SELECT 'customer_feedback' AS table_name, 'foreign_key:product_id' AS rule, CAST(feedback_id AS VARCHAR) AS row_key FROM customer_feedback WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION
SELECT 'competitor_prices' AS table_name, 'foreign_key:product_id' AS rule, CAST(competitor_price_id AS VARCHAR) AS row_key FROM competitor_prices WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
