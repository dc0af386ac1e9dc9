-- Texts longer than their declared maximum in characters.
SELECT 'customers' AS table_name, 'length:first_name' AS rule, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE length(first_name) > 100
UNION
SELECT 'customers' AS table_name, 'length:last_name' AS rule, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE length(last_name) > 100
UNION
SELECT 'customers' AS table_name, 'length:email' AS rule, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE length(email) > 255
UNION
SELECT 'customers' AS table_name, 'length:phone' AS rule, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE length(phone) > 50
UNION
SELECT 'customers' AS table_name, 'length:country' AS rule, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE length(country) > 100
UNION
SELECT 'customers' AS table_name, 'length:city' AS rule, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE length(city) > 100
UNION
SELECT 'customers' AS table_name, 'length:customer_segment' AS rule, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE length(customer_segment) > 50
UNION
SELECT 'products' AS table_name, 'length:sku' AS rule, CAST(product_id AS VARCHAR) AS row_key FROM products WHERE length(sku) > 50
UNION
SELECT 'products' AS table_name, 'length:product_name' AS rule, CAST(product_id AS VARCHAR) AS row_key FROM products WHERE length(product_name) > 255
UNION
SELECT 'products' AS table_name, 'length:category' AS rule, CAST(product_id AS VARCHAR) AS row_key FROM products WHERE length(category) > 100
UNION
SELECT 'products' AS table_name, 'length:supplier_name' AS rule, CAST(product_id AS VARCHAR) AS row_key FROM products WHERE length(supplier_name) > 255
UNION
SELECT 'shop_orders' AS table_name, 'length:order_status' AS rule, CAST(order_id AS VARCHAR) AS row_key FROM shop_orders WHERE length(order_status) > 50
UNION
SELECT 'shop_orders' AS table_name, 'length:sales_channel' AS rule, CAST(order_id AS VARCHAR) AS row_key FROM shop_orders WHERE length(sales_channel) > 50
UNION
SELECT 'shop_orders' AS table_name, 'length:shipping_country' AS rule, CAST(order_id AS VARCHAR) AS row_key FROM shop_orders WHERE length(shipping_country) > 100
UNION
SELECT 'shop_orders' AS table_name, 'length:shipping_city' AS rule, CAST(order_id AS VARCHAR) AS row_key FROM shop_orders WHERE length(shipping_city) > 100
UNION
SELECT 'inventory' AS table_name, 'length:warehouse_location' AS rule, CAST(inventory_id AS VARCHAR) AS row_key FROM inventory WHERE length(warehouse_location) > 100
UNION
SELECT 'customer_feedback' AS table_name, 'length:feedback_type' AS rule, CAST(feedback_id AS VARCHAR) AS row_key FROM customer_feedback WHERE length(feedback_type) > 50
UNION
SELECT 'customer_feedback' AS table_name, 'length:sentiment_label' AS rule, CAST(feedback_id AS VARCHAR) AS row_key FROM customer_feedback WHERE length(sentiment_label) > 50
UNION
SELECT 'competitor_prices' AS table_name, 'length:competitor_name' AS rule, CAST(competitor_price_id AS VARCHAR) AS row_key FROM competitor_prices WHERE length(competitor_name) > 255
