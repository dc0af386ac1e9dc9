-- Numbers outside their declared bounds (NULL passes).
SELECT 'products' AS table_name, 'range:unit_price' AS rule, CAST(product_id AS VARCHAR) AS row_key FROM products WHERE unit_price < 0
UNION
SELECT 'products' AS table_name, 'range:cost_price' AS rule, CAST(product_id AS VARCHAR) AS row_key FROM products WHERE cost_price < 0
UNION
SELECT 'shop_orders' AS table_name, 'range:total_amount' AS rule, CAST(order_id AS VARCHAR) AS row_key FROM shop_orders WHERE total_amount < 0
UNION
SELECT 'order_items' AS table_name, 'range:quantity' AS rule, CAST(order_item_id AS VARCHAR) AS row_key FROM order_items WHERE quantity <= 0
UNION
SELECT 'order_items' AS table_name, 'range:unit_price' AS rule, CAST(order_item_id AS VARCHAR) AS row_key FROM order_items WHERE unit_price < 0
UNION
SELECT 'order_items' AS table_name, 'range:discount_amount' AS rule, CAST(order_item_id AS VARCHAR) AS row_key FROM order_items WHERE discount_amount < 0
UNION
SELECT 'inventory' AS table_name, 'range:quantity_on_hand' AS rule, CAST(inventory_id AS VARCHAR) AS row_key FROM inventory WHERE quantity_on_hand < 0
UNION
SELECT 'inventory' AS table_name, 'range:reorder_level' AS rule, CAST(inventory_id AS VARCHAR) AS row_key FROM inventory WHERE reorder_level < 0
UNION
SELECT 'customer_feedback' AS table_name, 'range:rating' AS rule, CAST(feedback_id AS VARCHAR) AS row_key FROM customer_feedback WHERE rating < 1 OR rating > 5
UNION
SELECT 'competitor_prices' AS table_name, 'range:competitor_price' AS rule, CAST(competitor_price_id AS VARCHAR) AS row_key FROM competitor_prices WHERE competitor_price < 0
UNION
SELECT 'workflow_execution_logs' AS table_name, 'range:response_status_code' AS rule, CAST(log_id AS VARCHAR) AS row_key FROM workflow_execution_logs WHERE response_status_code < 100 OR response_status_code > 599
