-- Distinct, quarantined and clean row counts per business table.
WITH v AS (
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
UNION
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
UNION
SELECT 'customers' AS table_name, 'domain:customer_segment' AS rule, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE customer_segment IS NOT NULL AND customer_segment NOT IN ('retail', 'small_business', 'wholesale')
UNION
SELECT 'shop_orders' AS table_name, 'domain:order_status' AS rule, CAST(order_id AS VARCHAR) AS row_key FROM shop_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled', 'refunded')
UNION
SELECT 'shop_orders' AS table_name, 'domain:sales_channel' AS rule, CAST(order_id AS VARCHAR) AS row_key FROM shop_orders WHERE sales_channel IS NOT NULL AND sales_channel NOT IN ('online_store', 'marketplace', 'manual_invoice')
UNION
SELECT 'customer_feedback' AS table_name, 'domain:feedback_type' AS rule, CAST(feedback_id AS VARCHAR) AS row_key FROM customer_feedback WHERE feedback_type IS NOT NULL AND feedback_type NOT IN ('review', 'support_ticket', 'complaint', 'product_question')
UNION
SELECT 'customer_feedback' AS table_name, 'domain:sentiment_label' AS rule, CAST(feedback_id AS VARCHAR) AS row_key FROM customer_feedback WHERE sentiment_label IS NOT NULL AND sentiment_label NOT IN ('positive', 'neutral', 'negative')
UNION
SELECT 'workflow_execution_logs' AS table_name, 'domain:execution_status' AS rule, CAST(log_id AS VARCHAR) AS row_key FROM workflow_execution_logs WHERE execution_status IS NOT NULL AND execution_status NOT IN ('success', 'unauthorized', 'validation_error', 'error')
UNION
SELECT 'workflow_execution_logs' AS table_name, 'domain:auth_status' AS rule, CAST(log_id AS VARCHAR) AS row_key FROM workflow_execution_logs WHERE auth_status IS NOT NULL AND auth_status NOT IN ('authorized', 'unauthorized')
UNION
SELECT 'workflow_execution_logs' AS table_name, 'domain:payload_status' AS rule, CAST(log_id AS VARCHAR) AS row_key FROM workflow_execution_logs WHERE payload_status IS NOT NULL AND payload_status NOT IN ('success', 'error')
UNION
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
UNION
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
UNION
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
)
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE q) AS BIGINT) AS quarantined_rows,
       CAST(count(*) FILTER (WHERE NOT coalesce(q, false)) AS BIGINT) AS clean_rows
FROM (SELECT coalesce(CAST(customer_id AS VARCHAR) IN (SELECT row_key FROM v WHERE table_name = 'customers' AND rule <> 'unique:email')
              OR CAST(email AS VARCHAR) IN (SELECT row_key FROM v WHERE table_name = 'customers' AND rule = 'unique:email'), false) AS q
      FROM (SELECT DISTINCT * FROM customers))
UNION ALL
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE q) AS BIGINT) AS quarantined_rows,
       CAST(count(*) FILTER (WHERE NOT coalesce(q, false)) AS BIGINT) AS clean_rows
FROM (SELECT coalesce(CAST(product_id AS VARCHAR) IN (SELECT row_key FROM v WHERE table_name = 'products' AND rule <> 'unique:sku')
              OR CAST(sku AS VARCHAR) IN (SELECT row_key FROM v WHERE table_name = 'products' AND rule = 'unique:sku'), false) AS q
      FROM (SELECT DISTINCT * FROM products))
UNION ALL
SELECT 'shop_orders' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE q) AS BIGINT) AS quarantined_rows,
       CAST(count(*) FILTER (WHERE NOT coalesce(q, false)) AS BIGINT) AS clean_rows
FROM (SELECT coalesce(CAST(order_id AS VARCHAR) IN (SELECT row_key FROM v WHERE table_name = 'shop_orders'), false) AS q
      FROM (SELECT DISTINCT * FROM shop_orders))
UNION ALL
SELECT 'order_items' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE q) AS BIGINT) AS quarantined_rows,
       CAST(count(*) FILTER (WHERE NOT coalesce(q, false)) AS BIGINT) AS clean_rows
FROM (SELECT coalesce(CAST(order_item_id AS VARCHAR) IN (SELECT row_key FROM v WHERE table_name = 'order_items'), false) AS q
      FROM (SELECT DISTINCT * FROM order_items))
UNION ALL
SELECT 'inventory' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE q) AS BIGINT) AS quarantined_rows,
       CAST(count(*) FILTER (WHERE NOT coalesce(q, false)) AS BIGINT) AS clean_rows
FROM (SELECT coalesce(CAST(inventory_id AS VARCHAR) IN (SELECT row_key FROM v WHERE table_name = 'inventory' AND rule <> 'unique:product_id')
              OR CAST(product_id AS VARCHAR) IN (SELECT row_key FROM v WHERE table_name = 'inventory' AND rule = 'unique:product_id'), false) AS q
      FROM (SELECT DISTINCT * FROM inventory))
UNION ALL
SELECT 'customer_feedback' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE q) AS BIGINT) AS quarantined_rows,
       CAST(count(*) FILTER (WHERE NOT coalesce(q, false)) AS BIGINT) AS clean_rows
FROM (SELECT coalesce(CAST(feedback_id AS VARCHAR) IN (SELECT row_key FROM v WHERE table_name = 'customer_feedback'), false) AS q
      FROM (SELECT DISTINCT * FROM customer_feedback))
UNION ALL
SELECT 'competitor_prices' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE q) AS BIGINT) AS quarantined_rows,
       CAST(count(*) FILTER (WHERE NOT coalesce(q, false)) AS BIGINT) AS clean_rows
FROM (SELECT coalesce(CAST(competitor_price_id AS VARCHAR) IN (SELECT row_key FROM v WHERE table_name = 'competitor_prices'), false) AS q
      FROM (SELECT DISTINCT * FROM competitor_prices))
UNION ALL
SELECT 'workflow_execution_logs' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE q) AS BIGINT) AS quarantined_rows,
       CAST(count(*) FILTER (WHERE NOT coalesce(q, false)) AS BIGINT) AS clean_rows
FROM (SELECT coalesce(CAST(log_id AS VARCHAR) IN (SELECT row_key FROM v WHERE table_name = 'workflow_execution_logs'), false) AS q
      FROM (SELECT DISTINCT * FROM workflow_execution_logs))
