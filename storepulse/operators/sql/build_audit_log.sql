-- One audit row per distinct feedback or inventory request: raw values for validation errors, clean ones otherwise.
SELECT * FROM (
WITH r AS (
  SELECT DISTINCT request_id, received_at, endpoint, headers, body FROM webhook_requests
  WHERE endpoint = 'customer-feedback'
), auth AS (
  SELECT *, coalesce(sha256(coalesce(nullif(headers['x-webhook-secret'], ''),
                                     nullif(headers['X-Webhook-Secret'], ''),
                                     nullif(headers['X-WEBHOOK-SECRET'], ''))) = '548729b0c65a4172b20d61876b684f48e08cb4d2dfbc6278167235c1117033eb', false) AS authorized
  FROM r
), valid AS (
  SELECT request_id, received_at, authorized,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS j
  FROM auth
), obj AS (
  SELECT request_id, received_at, authorized,
         CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT'
                   AND len(json_keys(j)) = len(list_distinct(json_keys(j))) THEN j ELSE '{}' END AS b
  FROM valid
),
f AS (
  SELECT request_id, received_at, authorized,
         json_type(b, '$.customer_id') AS customer_id__t, json_extract_string(b, '$.customer_id') AS customer_id__s,
         json_type(b, '$.product_id') AS product_id__t, json_extract_string(b, '$.product_id') AS product_id__s,
         json_type(b, '$.rating') AS rating__t, json_extract_string(b, '$.rating') AS rating__s,
         json_type(b, '$.feedback_type') AS feedback_type__t, json_extract_string(b, '$.feedback_type') AS feedback_type__s,
         json_type(b, '$.feedback_text') AS feedback_text__t, json_extract_string(b, '$.feedback_text') AS feedback_text__s,
         json_type(b, '$.feedback_date') AS feedback_date__t, json_extract_string(b, '$.feedback_date') AS feedback_date__s
  FROM obj
),
n AS (
  SELECT *,
         CASE WHEN customer_id__t IS NULL THEN NULL WHEN customer_id__t = 'NULL' THEN 0.0 WHEN customer_id__t = 'BOOLEAN' THEN (CASE WHEN customer_id__s = 'true' THEN 1.0 ELSE 0.0 END) WHEN customer_id__t IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(customer_id__s AS DOUBLE) WHEN customer_id__t = 'VARCHAR' THEN (CASE WHEN regexp_replace(customer_id__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g') = '' THEN 0.0 WHEN regexp_full_match(regexp_replace(customer_id__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(customer_id__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END) END AS customer_id__n,
         CASE WHEN product_id__t IS NULL THEN NULL WHEN product_id__t = 'NULL' THEN 0.0 WHEN product_id__t = 'BOOLEAN' THEN (CASE WHEN product_id__s = 'true' THEN 1.0 ELSE 0.0 END) WHEN product_id__t IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(product_id__s AS DOUBLE) WHEN product_id__t = 'VARCHAR' THEN (CASE WHEN regexp_replace(product_id__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g') = '' THEN 0.0 WHEN regexp_full_match(regexp_replace(product_id__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(product_id__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END) END AS product_id__n,
         CASE WHEN rating__t IS NULL THEN NULL WHEN rating__t = 'NULL' THEN 0.0 WHEN rating__t = 'BOOLEAN' THEN (CASE WHEN rating__s = 'true' THEN 1.0 ELSE 0.0 END) WHEN rating__t IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(rating__s AS DOUBLE) WHEN rating__t = 'VARCHAR' THEN (CASE WHEN regexp_replace(rating__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g') = '' THEN 0.0 WHEN regexp_full_match(regexp_replace(rating__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(rating__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END) END AS rating__n
  FROM f
),
w AS (
  SELECT *,
         coalesce(customer_id__n IS NOT NULL AND isfinite(customer_id__n) AND customer_id__n = floor(customer_id__n), false) AS customer_id__whole,
         coalesce(abs(customer_id__n) <= 9.223372036854775807e18, false) AS customer_id__inrange,
         coalesce(product_id__n IS NOT NULL AND isfinite(product_id__n) AND product_id__n = floor(product_id__n), false) AS product_id__whole,
         coalesce(abs(product_id__n) <= 9.223372036854775807e18, false) AS product_id__inrange,
         coalesce(rating__n IS NOT NULL AND isfinite(rating__n) AND rating__n = floor(rating__n), false) AS rating__whole,
         coalesce(abs(rating__n) <= 2147483647.0, false) AS rating__inrange
  FROM n
),
p AS (
  SELECT request_id, received_at, authorized,
         CASE WHEN customer_id__whole AND customer_id__inrange THEN TRY_CAST(CASE WHEN customer_id__t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(customer_id__s AS BIGINT) ELSE CAST(customer_id__n AS BIGINT) END AS BIGINT) END AS customer_id,
         CASE WHEN product_id__whole AND product_id__inrange THEN TRY_CAST(CASE WHEN product_id__t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(product_id__s AS BIGINT) ELSE CAST(product_id__n AS BIGINT) END AS BIGINT) END AS product_id,
         CASE WHEN feedback_type__t IS NULL OR feedback_type__t = 'NULL' THEN '' WHEN feedback_type__t = 'VARCHAR' THEN regexp_replace(feedback_type__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g') WHEN feedback_type__t = 'BOOLEAN' THEN feedback_type__s WHEN feedback_type__t IN ('UBIGINT', 'BIGINT') THEN feedback_type__s WHEN feedback_type__t = 'DOUBLE' THEN (CASE WHEN isfinite(TRY_CAST(feedback_type__s AS DOUBLE)) AND TRY_CAST(feedback_type__s AS DOUBLE) = floor(TRY_CAST(feedback_type__s AS DOUBLE)) AND abs(TRY_CAST(feedback_type__s AS DOUBLE)) < 1e21 THEN CAST(CAST(TRY_CAST(feedback_type__s AS DOUBLE) AS DECIMAL(38,0)) AS VARCHAR) ELSE CAST(TRY_CAST(feedback_type__s AS DOUBLE) AS VARCHAR) END) END AS feedback_type,
         CASE WHEN rating__whole AND rating__inrange THEN TRY_CAST(CASE WHEN rating__t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(rating__s AS BIGINT) ELSE CAST(rating__n AS BIGINT) END AS INTEGER) END AS rating,
         CASE WHEN feedback_text__t IS NULL OR feedback_text__t = 'NULL' THEN '' WHEN feedback_text__t = 'VARCHAR' THEN regexp_replace(feedback_text__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g') WHEN feedback_text__t = 'BOOLEAN' THEN feedback_text__s WHEN feedback_text__t IN ('UBIGINT', 'BIGINT') THEN feedback_text__s WHEN feedback_text__t = 'DOUBLE' THEN (CASE WHEN isfinite(TRY_CAST(feedback_text__s AS DOUBLE)) AND TRY_CAST(feedback_text__s AS DOUBLE) = floor(TRY_CAST(feedback_text__s AS DOUBLE)) AND abs(TRY_CAST(feedback_text__s AS DOUBLE)) < 1e21 THEN CAST(CAST(TRY_CAST(feedback_text__s AS DOUBLE) AS DECIMAL(38,0)) AS VARCHAR) ELSE CAST(TRY_CAST(feedback_text__s AS DOUBLE) AS VARCHAR) END) END AS feedback_text,
         CASE WHEN (feedback_date__t IS NULL OR feedback_date__t = 'NULL' OR (feedback_date__t = 'VARCHAR' AND feedback_date__s = '') OR (feedback_date__t = 'BOOLEAN' AND feedback_date__s = 'false') OR (feedback_date__t IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(feedback_date__s AS DOUBLE) = 0)) THEN received_at WHEN feedback_date__t = 'VARCHAR' AND regexp_full_match(regexp_replace(feedback_date__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?([Zz]|[+-]\d{2}(:?\d{2})?)?)?') THEN (CASE WHEN regexp_matches(regexp_replace(feedback_date__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g'), '([Zz]|[+-]\d{2}(:?\d{2})?)$') THEN TRY_CAST(regexp_replace(feedback_date__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS TIMESTAMPTZ) ELSE timezone('UTC', TRY_CAST(regexp_replace(feedback_date__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS TIMESTAMP)) END) END AS feedback_date,
         (feedback_date__t IS NULL OR feedback_date__t = 'NULL' OR (feedback_date__t = 'VARCHAR' AND feedback_date__s = '') OR (feedback_date__t = 'BOOLEAN' AND feedback_date__s = 'false') OR (feedback_date__t IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(feedback_date__s AS DOUBLE) = 0)) AS date_falsy,
         NOT (customer_id__whole AND NOT customer_id__inrange)
           AND NOT (product_id__whole AND NOT product_id__inrange)
           AND NOT (rating__whole AND NOT rating__inrange) AS ints_storable,
         CASE WHEN customer_id__t IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND customer_id__whole AND customer_id__inrange THEN TRY_CAST(CASE WHEN customer_id__t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(customer_id__s AS BIGINT) ELSE CAST(customer_id__n AS BIGINT) END AS BIGINT) WHEN customer_id__t = 'VARCHAR' AND regexp_full_match(customer_id__s, '-?\d+') THEN TRY_CAST(customer_id__s AS BIGINT) END AS raw_customer_id,
         CASE WHEN product_id__t IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND product_id__whole AND product_id__inrange THEN TRY_CAST(CASE WHEN product_id__t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(product_id__s AS BIGINT) ELSE CAST(product_id__n AS BIGINT) END AS BIGINT) WHEN product_id__t = 'VARCHAR' AND regexp_full_match(product_id__s, '-?\d+') THEN TRY_CAST(product_id__s AS BIGINT) END AS raw_product_id,
         CASE WHEN feedback_type__t = 'VARCHAR' THEN feedback_type__s END AS raw_feedback_type,
         CASE WHEN rating__t IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND rating__whole AND rating__inrange THEN TRY_CAST(CASE WHEN rating__t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(rating__s AS BIGINT) ELSE CAST(rating__n AS BIGINT) END AS INTEGER) WHEN rating__t = 'VARCHAR' AND regexp_full_match(rating__s, '-?\d+') THEN TRY_CAST(rating__s AS INTEGER) END AS raw_rating,
         nullif(array_to_string(list_filter([CASE WHEN coalesce(customer_id__whole AND NOT customer_id__inrange, false) THEN 'customer_id is out of range' END, CASE WHEN coalesce(product_id__whole AND NOT product_id__inrange, false) THEN 'product_id is out of range' END, CASE WHEN coalesce(rating__whole AND NOT rating__inrange, false) THEN 'rating is out of range' END, CASE WHEN coalesce(NOT ((feedback_date__t IS NULL OR feedback_date__t = 'NULL' OR (feedback_date__t = 'VARCHAR' AND feedback_date__s = '') OR (feedback_date__t = 'BOOLEAN' AND feedback_date__s = 'false') OR (feedback_date__t IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(feedback_date__s AS DOUBLE) = 0)) OR CASE WHEN (feedback_date__t IS NULL OR feedback_date__t = 'NULL' OR (feedback_date__t = 'VARCHAR' AND feedback_date__s = '') OR (feedback_date__t = 'BOOLEAN' AND feedback_date__s = 'false') OR (feedback_date__t IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(feedback_date__s AS DOUBLE) = 0)) THEN received_at WHEN feedback_date__t = 'VARCHAR' AND regexp_full_match(regexp_replace(feedback_date__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?([Zz]|[+-]\d{2}(:?\d{2})?)?)?') THEN (CASE WHEN regexp_matches(regexp_replace(feedback_date__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g'), '([Zz]|[+-]\d{2}(:?\d{2})?)$') THEN TRY_CAST(regexp_replace(feedback_date__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS TIMESTAMPTZ) ELSE timezone('UTC', TRY_CAST(regexp_replace(feedback_date__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS TIMESTAMP)) END) END IS NOT NULL), false) THEN 'feedback_date is not a valid date' END], lambda x: x IS NOT NULL), '; '), '') AS unstorable,
         list_filter([
           CASE WHEN NOT coalesce(customer_id__whole AND customer_id__n > 0, false) THEN 'customer_id is required and must be a positive number' END,
           CASE WHEN NOT coalesce(product_id__whole AND product_id__n > 0, false) THEN 'product_id is required and must be a positive number' END,
           CASE WHEN NOT coalesce(CASE WHEN feedback_type__t IS NULL OR feedback_type__t = 'NULL' THEN '' WHEN feedback_type__t = 'VARCHAR' THEN regexp_replace(feedback_type__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g') WHEN feedback_type__t = 'BOOLEAN' THEN feedback_type__s WHEN feedback_type__t IN ('UBIGINT', 'BIGINT') THEN feedback_type__s WHEN feedback_type__t = 'DOUBLE' THEN (CASE WHEN isfinite(TRY_CAST(feedback_type__s AS DOUBLE)) AND TRY_CAST(feedback_type__s AS DOUBLE) = floor(TRY_CAST(feedback_type__s AS DOUBLE)) AND abs(TRY_CAST(feedback_type__s AS DOUBLE)) < 1e21 THEN CAST(CAST(TRY_CAST(feedback_type__s AS DOUBLE) AS DECIMAL(38,0)) AS VARCHAR) ELSE CAST(TRY_CAST(feedback_type__s AS DOUBLE) AS VARCHAR) END) END IN ('review', 'support_ticket', 'complaint', 'product_question'), false) THEN 'feedback_type must be one of: review, support_ticket, complaint, product_question' END,
           CASE WHEN NOT coalesce(rating__whole AND rating__n >= 1 AND rating__n <= 5, false) THEN 'rating must be a number between 1 and 5' END,
           CASE WHEN NOT coalesce(CASE WHEN feedback_text__t IS NULL OR feedback_text__t = 'NULL' THEN '' WHEN feedback_text__t = 'VARCHAR' THEN regexp_replace(feedback_text__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g') WHEN feedback_text__t = 'BOOLEAN' THEN feedback_text__s WHEN feedback_text__t IN ('UBIGINT', 'BIGINT') THEN feedback_text__s WHEN feedback_text__t = 'DOUBLE' THEN (CASE WHEN isfinite(TRY_CAST(feedback_text__s AS DOUBLE)) AND TRY_CAST(feedback_text__s AS DOUBLE) = floor(TRY_CAST(feedback_text__s AS DOUBLE)) AND abs(TRY_CAST(feedback_text__s AS DOUBLE)) < 1e21 THEN CAST(CAST(TRY_CAST(feedback_text__s AS DOUBLE) AS DECIMAL(38,0)) AS VARCHAR) ELSE CAST(TRY_CAST(feedback_text__s AS DOUBLE) AS VARCHAR) END) END <> '', false) THEN 'feedback_text is required and cannot be empty' END
         ], lambda x: x IS NOT NULL) AS errors
  FROM w
), q AS (
  SELECT *, ints_storable AND (date_falsy OR feedback_date IS NOT NULL) AS storable FROM p
), e AS (SELECT *, coalesce(unstorable, nullif(array_to_string(list_filter([CASE WHEN coalesce(customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL), false) THEN 'customer_id does not exist' END, CASE WHEN coalesce(product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL), false) THEN 'product_id does not exist' END], lambda x: x IS NOT NULL), '; '), '')) AS reason FROM q),
o AS (SELECT *, CASE WHEN NOT authorized THEN 'unauthorized' WHEN len(errors) > 0 THEN 'validation_error' WHEN reason IS NOT NULL THEN 'error' ELSE 'success' END AS s FROM e)
SELECT request_id, 'customer_feedback_webhook' AS workflow_name, 'customer-feedback-webhook' AS event_source, s AS execution_status,
       CASE WHEN s = 'unauthorized' THEN 'unauthorized' ELSE 'authorized' END AS auth_status,
       CASE WHEN s = 'unauthorized' THEN NULL WHEN s = 'validation_error' THEN 'error' ELSE 'success' END AS payload_status,
       CAST(CASE s WHEN 'unauthorized' THEN 401 WHEN 'validation_error' THEN 400 WHEN 'error' THEN 500 ELSE 200 END AS INTEGER) AS response_status_code,
       CASE WHEN s = 'unauthorized' THEN NULL WHEN s = 'validation_error' THEN raw_customer_id ELSE customer_id END AS customer_id,
       CASE WHEN s = 'unauthorized' THEN NULL WHEN s = 'validation_error' THEN raw_product_id ELSE product_id END AS product_id,
       CASE WHEN s = 'unauthorized' THEN NULL WHEN s = 'validation_error' THEN raw_feedback_type ELSE feedback_type END AS feedback_type,
       CAST(CASE WHEN s = 'unauthorized' THEN NULL WHEN s = 'validation_error' THEN raw_rating ELSE rating END AS INTEGER) AS rating,
       CASE WHEN s = 'unauthorized' THEN 'Unauthorized request'
            WHEN s = 'validation_error' THEN array_to_string(errors, '; ')
            WHEN s = 'error' THEN reason END AS error_message,
       received_at AS created_at
FROM o
)
UNION ALL
SELECT * FROM (
WITH r AS (
  SELECT DISTINCT request_id, received_at, endpoint, headers, body FROM webhook_requests
  WHERE endpoint = 'inventory-update'
), auth AS (
  SELECT *, coalesce(sha256(coalesce(nullif(headers['x-webhook-secret'], ''),
                                     nullif(headers['X-Webhook-Secret'], ''),
                                     nullif(headers['X-WEBHOOK-SECRET'], ''))) = '548729b0c65a4172b20d61876b684f48e08cb4d2dfbc6278167235c1117033eb', false) AS authorized
  FROM r
), valid AS (
  SELECT request_id, received_at, authorized,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS j
  FROM auth
), obj AS (
  SELECT request_id, received_at, authorized,
         CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT'
                   AND len(json_keys(j)) = len(list_distinct(json_keys(j))) THEN j ELSE '{}' END AS b
  FROM valid
),
f AS (
  SELECT request_id, received_at, authorized,
         json_type(b, '$.product_id') AS product_id__t, json_extract_string(b, '$.product_id') AS product_id__s,
         json_type(b, '$.quantity_on_hand') AS quantity_on_hand__t, json_extract_string(b, '$.quantity_on_hand') AS quantity_on_hand__s,
         json_type(b, '$.reorder_level') AS reorder_level__t, json_extract_string(b, '$.reorder_level') AS reorder_level__s,
         json_type(b, '$.update_reason') AS update_reason__t, json_extract_string(b, '$.update_reason') AS update_reason__s,
         json_type(b, '$.updated_at') AS updated_at__t, json_extract_string(b, '$.updated_at') AS updated_at__s
  FROM obj
),
n AS (
  SELECT *,
         CASE WHEN product_id__t IS NULL THEN NULL WHEN product_id__t = 'NULL' THEN 0.0 WHEN product_id__t = 'BOOLEAN' THEN (CASE WHEN product_id__s = 'true' THEN 1.0 ELSE 0.0 END) WHEN product_id__t IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(product_id__s AS DOUBLE) WHEN product_id__t = 'VARCHAR' THEN (CASE WHEN regexp_replace(product_id__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g') = '' THEN 0.0 WHEN regexp_full_match(regexp_replace(product_id__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(product_id__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END) END AS product_id__n,
         CASE WHEN quantity_on_hand__t IS NULL THEN NULL WHEN quantity_on_hand__t = 'NULL' THEN 0.0 WHEN quantity_on_hand__t = 'BOOLEAN' THEN (CASE WHEN quantity_on_hand__s = 'true' THEN 1.0 ELSE 0.0 END) WHEN quantity_on_hand__t IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(quantity_on_hand__s AS DOUBLE) WHEN quantity_on_hand__t = 'VARCHAR' THEN (CASE WHEN regexp_replace(quantity_on_hand__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g') = '' THEN 0.0 WHEN regexp_full_match(regexp_replace(quantity_on_hand__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(quantity_on_hand__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END) END AS quantity_on_hand__n,
         CASE WHEN reorder_level__t IS NULL THEN NULL WHEN reorder_level__t = 'NULL' THEN 0.0 WHEN reorder_level__t = 'BOOLEAN' THEN (CASE WHEN reorder_level__s = 'true' THEN 1.0 ELSE 0.0 END) WHEN reorder_level__t IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(reorder_level__s AS DOUBLE) WHEN reorder_level__t = 'VARCHAR' THEN (CASE WHEN regexp_replace(reorder_level__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g') = '' THEN 0.0 WHEN regexp_full_match(regexp_replace(reorder_level__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(reorder_level__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END) END AS reorder_level__n
  FROM f
),
w AS (
  SELECT *,
         coalesce(product_id__n IS NOT NULL AND isfinite(product_id__n) AND product_id__n = floor(product_id__n), false) AS product_id__whole,
         coalesce(abs(product_id__n) <= 9.223372036854775807e18, false) AS product_id__inrange,
         coalesce(quantity_on_hand__n IS NOT NULL AND isfinite(quantity_on_hand__n) AND quantity_on_hand__n = floor(quantity_on_hand__n), false) AS quantity_on_hand__whole,
         coalesce(abs(quantity_on_hand__n) <= 2147483647.0, false) AS quantity_on_hand__inrange,
         coalesce(reorder_level__n IS NOT NULL AND isfinite(reorder_level__n) AND reorder_level__n = floor(reorder_level__n), false) AS reorder_level__whole,
         coalesce(abs(reorder_level__n) <= 2147483647.0, false) AS reorder_level__inrange
  FROM n
),
p AS (
  SELECT request_id, received_at, authorized,
         CASE WHEN product_id__whole AND product_id__inrange THEN TRY_CAST(CASE WHEN product_id__t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(product_id__s AS BIGINT) ELSE CAST(product_id__n AS BIGINT) END AS BIGINT) END AS product_id,
         CASE WHEN quantity_on_hand__whole AND quantity_on_hand__inrange THEN TRY_CAST(CASE WHEN quantity_on_hand__t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(quantity_on_hand__s AS BIGINT) ELSE CAST(quantity_on_hand__n AS BIGINT) END AS INTEGER) END AS quantity_on_hand,
         quantity_on_hand__t IS NOT NULL AS quantity_provided,
         CASE WHEN (reorder_level__t IS NOT NULL AND reorder_level__t <> 'NULL' AND NOT (reorder_level__t = 'VARCHAR' AND reorder_level__s = '')) THEN CASE WHEN reorder_level__whole AND reorder_level__inrange THEN TRY_CAST(CASE WHEN reorder_level__t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(reorder_level__s AS BIGINT) ELSE CAST(reorder_level__n AS BIGINT) END AS INTEGER) END END AS reorder_level,
         (reorder_level__t IS NOT NULL AND reorder_level__t <> 'NULL' AND NOT (reorder_level__t = 'VARCHAR' AND reorder_level__s = '')) AS level_provided,
         coalesce(CASE WHEN update_reason__t IS NULL OR update_reason__t = 'NULL' THEN '' WHEN update_reason__t = 'VARCHAR' THEN regexp_replace(update_reason__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g') WHEN update_reason__t = 'BOOLEAN' THEN update_reason__s WHEN update_reason__t IN ('UBIGINT', 'BIGINT') THEN update_reason__s WHEN update_reason__t = 'DOUBLE' THEN (CASE WHEN isfinite(TRY_CAST(update_reason__s AS DOUBLE)) AND TRY_CAST(update_reason__s AS DOUBLE) = floor(TRY_CAST(update_reason__s AS DOUBLE)) AND abs(TRY_CAST(update_reason__s AS DOUBLE)) < 1e21 THEN CAST(CAST(TRY_CAST(update_reason__s AS DOUBLE) AS DECIMAL(38,0)) AS VARCHAR) ELSE CAST(TRY_CAST(update_reason__s AS DOUBLE) AS VARCHAR) END) END, '') AS update_reason,
         CASE WHEN (updated_at__t IS NULL OR updated_at__t = 'NULL' OR (updated_at__t = 'VARCHAR' AND updated_at__s = '') OR (updated_at__t = 'BOOLEAN' AND updated_at__s = 'false') OR (updated_at__t IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(updated_at__s AS DOUBLE) = 0)) THEN received_at WHEN updated_at__t = 'VARCHAR' AND regexp_full_match(regexp_replace(updated_at__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?([Zz]|[+-]\d{2}(:?\d{2})?)?)?') THEN (CASE WHEN regexp_matches(regexp_replace(updated_at__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g'), '([Zz]|[+-]\d{2}(:?\d{2})?)$') THEN TRY_CAST(regexp_replace(updated_at__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS TIMESTAMPTZ) ELSE timezone('UTC', TRY_CAST(regexp_replace(updated_at__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS TIMESTAMP)) END) END AS updated_at,
         (updated_at__t IS NULL OR updated_at__t = 'NULL' OR (updated_at__t = 'VARCHAR' AND updated_at__s = '') OR (updated_at__t = 'BOOLEAN' AND updated_at__s = 'false') OR (updated_at__t IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(updated_at__s AS DOUBLE) = 0)) AS date_falsy,
         NOT (product_id__whole AND NOT product_id__inrange)
           AND NOT (quantity_on_hand__whole AND NOT quantity_on_hand__inrange)
           AND NOT ((reorder_level__t IS NOT NULL AND reorder_level__t <> 'NULL' AND NOT (reorder_level__t = 'VARCHAR' AND reorder_level__s = '')) AND reorder_level__whole AND NOT reorder_level__inrange) AS ints_storable,
         CASE WHEN product_id__t IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND product_id__whole AND product_id__inrange THEN TRY_CAST(CASE WHEN product_id__t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(product_id__s AS BIGINT) ELSE CAST(product_id__n AS BIGINT) END AS BIGINT) WHEN product_id__t = 'VARCHAR' AND regexp_full_match(product_id__s, '-?\d+') THEN TRY_CAST(product_id__s AS BIGINT) END AS raw_product_id,
         nullif(array_to_string(list_filter([CASE WHEN coalesce(product_id__whole AND NOT product_id__inrange, false) THEN 'product_id is out of range' END, CASE WHEN coalesce(quantity_on_hand__whole AND NOT quantity_on_hand__inrange, false) THEN 'quantity_on_hand is out of range' END, CASE WHEN coalesce((reorder_level__t IS NOT NULL AND reorder_level__t <> 'NULL' AND NOT (reorder_level__t = 'VARCHAR' AND reorder_level__s = '')) AND reorder_level__whole AND NOT reorder_level__inrange, false) THEN 'reorder_level is out of range' END, CASE WHEN coalesce(NOT ((updated_at__t IS NULL OR updated_at__t = 'NULL' OR (updated_at__t = 'VARCHAR' AND updated_at__s = '') OR (updated_at__t = 'BOOLEAN' AND updated_at__s = 'false') OR (updated_at__t IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(updated_at__s AS DOUBLE) = 0)) OR CASE WHEN (updated_at__t IS NULL OR updated_at__t = 'NULL' OR (updated_at__t = 'VARCHAR' AND updated_at__s = '') OR (updated_at__t = 'BOOLEAN' AND updated_at__s = 'false') OR (updated_at__t IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(updated_at__s AS DOUBLE) = 0)) THEN received_at WHEN updated_at__t = 'VARCHAR' AND regexp_full_match(regexp_replace(updated_at__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?([Zz]|[+-]\d{2}(:?\d{2})?)?)?') THEN (CASE WHEN regexp_matches(regexp_replace(updated_at__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g'), '([Zz]|[+-]\d{2}(:?\d{2})?)$') THEN TRY_CAST(regexp_replace(updated_at__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS TIMESTAMPTZ) ELSE timezone('UTC', TRY_CAST(regexp_replace(updated_at__s, '^[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+|[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS TIMESTAMP)) END) END IS NOT NULL), false) THEN 'updated_at is not a valid date' END], lambda x: x IS NOT NULL), '; '), '') AS unstorable,
         list_filter([
           CASE WHEN NOT coalesce(product_id__whole AND product_id__n > 0, false) THEN 'product_id is required and must be a positive number' END,
           CASE WHEN NOT coalesce(quantity_on_hand__t IS NOT NULL AND quantity_on_hand__whole AND quantity_on_hand__n >= 0, false) THEN 'quantity_on_hand is required and must be a number greater than or equal to 0' END,
           CASE WHEN NOT coalesce(NOT (reorder_level__t IS NOT NULL AND reorder_level__t <> 'NULL' AND NOT (reorder_level__t = 'VARCHAR' AND reorder_level__s = '')) OR (reorder_level__whole AND reorder_level__n >= 0), false) THEN 'reorder_level must be a number greater than or equal to 0 when provided' END
         ], lambda x: x IS NOT NULL) AS errors
  FROM w
), q AS (
  SELECT *, ints_storable AND (date_falsy OR updated_at IS NOT NULL) AS storable FROM p
), e AS (SELECT *, coalesce(unstorable, nullif(array_to_string(list_filter([CASE WHEN coalesce(product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM inventory WHERE product_id IS NOT NULL), false) THEN 'product_id has no inventory row' END], lambda x: x IS NOT NULL), '; '), '')) AS reason FROM q),
o AS (SELECT *, CASE WHEN NOT authorized THEN 'unauthorized' WHEN len(errors) > 0 THEN 'validation_error' WHEN reason IS NOT NULL THEN 'error' ELSE 'success' END AS s FROM e)
SELECT request_id, 'inventory_update_webhook' AS workflow_name, 'inventory-update-webhook' AS event_source, s AS execution_status,
       CASE WHEN s = 'unauthorized' THEN 'unauthorized' ELSE 'authorized' END AS auth_status,
       CASE WHEN s = 'unauthorized' THEN NULL WHEN s = 'validation_error' THEN 'error' ELSE 'success' END AS payload_status,
       CAST(CASE s WHEN 'unauthorized' THEN 401 WHEN 'validation_error' THEN 400 WHEN 'error' THEN 500 ELSE 200 END AS INTEGER) AS response_status_code,
       CAST(NULL AS BIGINT) AS customer_id,
       CASE WHEN s = 'unauthorized' THEN NULL WHEN s = 'validation_error' THEN raw_product_id ELSE product_id END AS product_id,
       CAST(NULL AS VARCHAR) AS feedback_type, CAST(NULL AS INTEGER) AS rating,
       CASE WHEN s = 'unauthorized' THEN 'Unauthorized request'
            WHEN s = 'validation_error' THEN array_to_string(errors, '; ')
            WHEN s = 'error' THEN reason END AS error_message,
       received_at AS created_at
FROM o
)
