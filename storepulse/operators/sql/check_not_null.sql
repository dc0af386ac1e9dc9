-- NULLs in required columns, one row per (table, column, row key).
SELECT 'customers' AS table_name, 'not_null:customer_id' AS rule, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE customer_id IS NULL
UNION
SELECT 'customers' AS table_name, 'not_null:first_name' AS rule, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE first_name IS NULL
UNION
SELECT 'customers' AS table_name, 'not_null:last_name' AS rule, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE last_name IS NULL
UNION
SELECT 'customers' AS table_name, 'not_null:email' AS rule, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE email IS NULL
UNION
SELECT 'customers' AS table_name, 'not_null:country' AS rule, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE country IS NULL
UNION
SELECT 'customers' AS table_name, 'not_null:customer_segment' AS rule, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE customer_segment IS NULL
UNION
SELECT 'customers' AS table_name, 'not_null:marketing_consent' AS rule, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE marketing_consent IS NULL
UNION
SELECT 'customers' AS table_name, 'not_null:created_at' AS rule, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE created_at IS NULL
UNION
SELECT 'products' AS table_name, 'not_null:product_id' AS rule, CAST(product_id AS VARCHAR) AS row_key FROM products WHERE product_id IS NULL
UNION
SELECT 'products' AS table_name, 'not_null:sku' AS rule, CAST(product_id AS VARCHAR) AS row_key FROM products WHERE sku IS NULL
UNION
SELECT 'products' AS table_name, 'not_null:product_name' AS rule, CAST(product_id AS VARCHAR) AS row_key FROM products WHERE product_name IS NULL
UNION
SELECT 'products' AS table_name, 'not_null:category' AS rule, CAST(product_id AS VARCHAR) AS row_key FROM products WHERE category IS NULL
UNION
SELECT 'products' AS table_name, 'not_null:unit_price' AS rule, CAST(product_id AS VARCHAR) AS row_key FROM products WHERE unit_price IS NULL
UNION
SELECT 'products' AS table_name, 'not_null:cost_price' AS rule, CAST(product_id AS VARCHAR) AS row_key FROM products WHERE cost_price IS NULL
UNION
SELECT 'products' AS table_name, 'not_null:is_active' AS rule, CAST(product_id AS VARCHAR) AS row_key FROM products WHERE is_active IS NULL
UNION
SELECT 'products' AS table_name, 'not_null:created_at' AS rule, CAST(product_id AS VARCHAR) AS row_key FROM products WHERE created_at IS NULL
UNION
SELECT 'shop_orders' AS table_name, 'not_null:order_id' AS rule, CAST(order_id AS VARCHAR) AS row_key FROM shop_orders WHERE order_id IS NULL
UNION
SELECT 'shop_orders' AS table_name, 'not_null:customer_id' AS rule, CAST(order_id AS VARCHAR) AS row_key FROM shop_orders WHERE customer_id IS NULL
UNION
SELECT 'shop_orders' AS table_name, 'not_null:order_date' AS rule, CAST(order_id AS VARCHAR) AS row_key FROM shop_orders WHERE order_date IS NULL
UNION
SELECT 'shop_orders' AS table_name, 'not_null:order_status' AS rule, CAST(order_id AS VARCHAR) AS row_key FROM shop_orders WHERE order_status IS NULL
UNION
SELECT 'shop_orders' AS table_name, 'not_null:sales_channel' AS rule, CAST(order_id AS VARCHAR) AS row_key FROM shop_orders WHERE sales_channel IS NULL
UNION
SELECT 'shop_orders' AS table_name, 'not_null:shipping_country' AS rule, CAST(order_id AS VARCHAR) AS row_key FROM shop_orders WHERE shipping_country IS NULL
UNION
SELECT 'shop_orders' AS table_name, 'not_null:total_amount' AS rule, CAST(order_id AS VARCHAR) AS row_key FROM shop_orders WHERE total_amount IS NULL
UNION
SELECT 'shop_orders' AS table_name, 'not_null:created_at' AS rule, CAST(order_id AS VARCHAR) AS row_key FROM shop_orders WHERE created_at IS NULL
UNION
SELECT 'order_items' AS table_name, 'not_null:order_item_id' AS rule, CAST(order_item_id AS VARCHAR) AS row_key FROM order_items WHERE order_item_id IS NULL
UNION
SELECT 'order_items' AS table_name, 'not_null:order_id' AS rule, CAST(order_item_id AS VARCHAR) AS row_key FROM order_items WHERE order_id IS NULL
UNION
SELECT 'order_items' AS table_name, 'not_null:product_id' AS rule, CAST(order_item_id AS VARCHAR) AS row_key FROM order_items WHERE product_id IS NULL
UNION
SELECT 'order_items' AS table_name, 'not_null:quantity' AS rule, CAST(order_item_id AS VARCHAR) AS row_key FROM order_items WHERE quantity IS NULL
UNION
SELECT 'order_items' AS table_name, 'not_null:unit_price' AS rule, CAST(order_item_id AS VARCHAR) AS row_key FROM order_items WHERE unit_price IS NULL
UNION
SELECT 'order_items' AS table_name, 'not_null:discount_amount' AS rule, CAST(order_item_id AS VARCHAR) AS row_key FROM order_items WHERE discount_amount IS NULL
UNION
SELECT 'inventory' AS table_name, 'not_null:inventory_id' AS rule, CAST(inventory_id AS VARCHAR) AS row_key FROM inventory WHERE inventory_id IS NULL
UNION
SELECT 'inventory' AS table_name, 'not_null:product_id' AS rule, CAST(inventory_id AS VARCHAR) AS row_key FROM inventory WHERE product_id IS NULL
UNION
SELECT 'inventory' AS table_name, 'not_null:quantity_on_hand' AS rule, CAST(inventory_id AS VARCHAR) AS row_key FROM inventory WHERE quantity_on_hand IS NULL
UNION
SELECT 'inventory' AS table_name, 'not_null:reorder_level' AS rule, CAST(inventory_id AS VARCHAR) AS row_key FROM inventory WHERE reorder_level IS NULL
UNION
SELECT 'inventory' AS table_name, 'not_null:warehouse_location' AS rule, CAST(inventory_id AS VARCHAR) AS row_key FROM inventory WHERE warehouse_location IS NULL
UNION
SELECT 'inventory' AS table_name, 'not_null:updated_at' AS rule, CAST(inventory_id AS VARCHAR) AS row_key FROM inventory WHERE updated_at IS NULL
UNION
SELECT 'customer_feedback' AS table_name, 'not_null:feedback_id' AS rule, CAST(feedback_id AS VARCHAR) AS row_key FROM customer_feedback WHERE feedback_id IS NULL
UNION
SELECT 'customer_feedback' AS table_name, 'not_null:feedback_date' AS rule, CAST(feedback_id AS VARCHAR) AS row_key FROM customer_feedback WHERE feedback_date IS NULL
UNION
SELECT 'customer_feedback' AS table_name, 'not_null:feedback_type' AS rule, CAST(feedback_id AS VARCHAR) AS row_key FROM customer_feedback WHERE feedback_type IS NULL
UNION
SELECT 'customer_feedback' AS table_name, 'not_null:feedback_text' AS rule, CAST(feedback_id AS VARCHAR) AS row_key FROM customer_feedback WHERE feedback_text IS NULL
UNION
SELECT 'customer_feedback' AS table_name, 'not_null:created_at' AS rule, CAST(feedback_id AS VARCHAR) AS row_key FROM customer_feedback WHERE created_at IS NULL
UNION
SELECT 'competitor_prices' AS table_name, 'not_null:competitor_price_id' AS rule, CAST(competitor_price_id AS VARCHAR) AS row_key FROM competitor_prices WHERE competitor_price_id IS NULL
UNION
SELECT 'competitor_prices' AS table_name, 'not_null:product_id' AS rule, CAST(competitor_price_id AS VARCHAR) AS row_key FROM competitor_prices WHERE product_id IS NULL
UNION
SELECT 'competitor_prices' AS table_name, 'not_null:competitor_name' AS rule, CAST(competitor_price_id AS VARCHAR) AS row_key FROM competitor_prices WHERE competitor_name IS NULL
UNION
SELECT 'competitor_prices' AS table_name, 'not_null:competitor_price' AS rule, CAST(competitor_price_id AS VARCHAR) AS row_key FROM competitor_prices WHERE competitor_price IS NULL
UNION
SELECT 'competitor_prices' AS table_name, 'not_null:checked_at' AS rule, CAST(competitor_price_id AS VARCHAR) AS row_key FROM competitor_prices WHERE checked_at IS NULL
UNION
SELECT 'workflow_execution_logs' AS table_name, 'not_null:log_id' AS rule, CAST(log_id AS VARCHAR) AS row_key FROM workflow_execution_logs WHERE log_id IS NULL
UNION
SELECT 'workflow_execution_logs' AS table_name, 'not_null:workflow_name' AS rule, CAST(log_id AS VARCHAR) AS row_key FROM workflow_execution_logs WHERE workflow_name IS NULL
UNION
SELECT 'workflow_execution_logs' AS table_name, 'not_null:event_source' AS rule, CAST(log_id AS VARCHAR) AS row_key FROM workflow_execution_logs WHERE event_source IS NULL
UNION
SELECT 'workflow_execution_logs' AS table_name, 'not_null:execution_status' AS rule, CAST(log_id AS VARCHAR) AS row_key FROM workflow_execution_logs WHERE execution_status IS NULL
UNION
SELECT 'workflow_execution_logs' AS table_name, 'not_null:created_at' AS rule, CAST(log_id AS VARCHAR) AS row_key FROM workflow_execution_logs WHERE created_at IS NULL
