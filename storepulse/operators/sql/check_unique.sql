-- Key values held by two or more rows.
SELECT 'customers' AS table_name, 'unique:customer_id' AS rule, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION
SELECT 'customers' AS table_name, 'unique:email' AS rule, CAST(email AS VARCHAR) AS row_key FROM customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION
SELECT 'products' AS table_name, 'unique:product_id' AS rule, CAST(product_id AS VARCHAR) AS row_key FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION
SELECT 'products' AS table_name, 'unique:sku' AS rule, CAST(sku AS VARCHAR) AS row_key FROM products WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1
UNION
SELECT 'shop_orders' AS table_name, 'unique:order_id' AS rule, CAST(order_id AS VARCHAR) AS row_key FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION
SELECT 'order_items' AS table_name, 'unique:order_item_id' AS rule, CAST(order_item_id AS VARCHAR) AS row_key FROM order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1
UNION
SELECT 'inventory' AS table_name, 'unique:inventory_id' AS rule, CAST(inventory_id AS VARCHAR) AS row_key FROM inventory WHERE inventory_id IS NOT NULL GROUP BY inventory_id HAVING count(*) > 1
UNION
SELECT 'inventory' AS table_name, 'unique:product_id' AS rule, CAST(product_id AS VARCHAR) AS row_key FROM inventory WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION
SELECT 'customer_feedback' AS table_name, 'unique:feedback_id' AS rule, CAST(feedback_id AS VARCHAR) AS row_key FROM customer_feedback WHERE feedback_id IS NOT NULL GROUP BY feedback_id HAVING count(*) > 1
UNION
SELECT 'competitor_prices' AS table_name, 'unique:competitor_price_id' AS rule, CAST(competitor_price_id AS VARCHAR) AS row_key FROM competitor_prices WHERE competitor_price_id IS NOT NULL GROUP BY competitor_price_id HAVING count(*) > 1
UNION
SELECT 'workflow_execution_logs' AS table_name, 'unique:log_id' AS rule, CAST(log_id AS VARCHAR) AS row_key FROM workflow_execution_logs WHERE log_id IS NOT NULL GROUP BY log_id HAVING count(*) > 1
