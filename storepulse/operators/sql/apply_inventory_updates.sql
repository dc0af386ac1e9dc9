-- Inventory after every successful update: last arrival wins; the level from the last update that provided one.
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
         list_filter([
           CASE WHEN NOT coalesce(product_id__whole AND product_id__n > 0, false) THEN 'product_id is required and must be a positive number' END,
           CASE WHEN NOT coalesce(quantity_on_hand__t IS NOT NULL AND quantity_on_hand__whole AND quantity_on_hand__n >= 0, false) THEN 'quantity_on_hand is required and must be a number greater than or equal to 0' END,
           CASE WHEN NOT coalesce(NOT (reorder_level__t IS NOT NULL AND reorder_level__t <> 'NULL' AND NOT (reorder_level__t = 'VARCHAR' AND reorder_level__s = '')) OR (reorder_level__whole AND reorder_level__n >= 0), false) THEN 'reorder_level must be a number greater than or equal to 0 when provided' END
         ], lambda x: x IS NOT NULL) AS errors
  FROM w
), q AS (
  SELECT *, ints_storable AND (date_falsy OR updated_at IS NOT NULL) AS storable FROM p
), o AS (SELECT *, CASE WHEN NOT authorized THEN 'unauthorized' WHEN len(errors) > 0 THEN 'validation_error'
            WHEN NOT storable OR product_id NOT IN (SELECT product_id FROM inventory WHERE product_id IS NOT NULL) THEN 'error'
            ELSE 'success' END AS s FROM q), ok AS (SELECT * FROM o WHERE s = 'success'),
last_q AS (SELECT product_id, arg_max(quantity_on_hand, (received_at, request_id)) AS qty,
                  arg_max(updated_at, (received_at, request_id)) AS upd FROM ok GROUP BY product_id),
last_l AS (SELECT product_id, arg_max(reorder_level, (received_at, request_id)) AS lvl
           FROM ok WHERE reorder_level IS NOT NULL GROUP BY product_id)
SELECT i.inventory_id, i.product_id, CAST(coalesce(q.qty, i.quantity_on_hand) AS INTEGER) AS quantity_on_hand,
       CAST(coalesce(l.lvl, i.reorder_level) AS INTEGER) AS reorder_level, i.warehouse_location,
       CASE WHEN q.product_id IS NOT NULL THEN q.upd ELSE i.updated_at END AS updated_at
FROM inventory i LEFT JOIN last_q q USING (product_id) LEFT JOIN last_l l USING (product_id)
