-- Stored feedback plus accepted feedback requests under new ids in arrival order.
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
), o AS (SELECT *, CASE WHEN NOT authorized THEN 'unauthorized' WHEN len(errors) > 0 THEN 'validation_error'
            WHEN NOT storable OR customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
                 OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'error'
            ELSE 'success' END AS s FROM q)
SELECT feedback_id, customer_id, product_id, feedback_date, feedback_type, rating, feedback_text,
       sentiment_label, created_at FROM customer_feedback
UNION ALL
SELECT (SELECT coalesce(max(feedback_id), 0) FROM customer_feedback)
         + row_number() OVER (ORDER BY received_at, request_id) AS feedback_id,
       customer_id, product_id, feedback_date, feedback_type, rating, feedback_text,
       CASE WHEN rating >= 4 THEN 'positive' WHEN rating = 3 THEN 'neutral' WHEN rating <= 2 THEN 'negative' END,
       received_at
FROM o WHERE s = 'success'
