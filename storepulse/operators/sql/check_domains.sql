-- Values outside their enumerated domain (NULL passes).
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
