-- Days that stock lasts at the sales of the last 30 days; halves round away from zero in whole cents.
WITH o AS (SELECT DISTINCT order_id, CAST(order_date AT TIME ZONE 'UTC' AS DATE) AS day FROM shop_orders
           WHERE order_status NOT IN ('cancelled', 'refunded')),
l AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT product_id, sum(quantity) AS n FROM l JOIN o USING (order_id)
      WHERE day > (SELECT max(day) FROM o) - 30 GROUP BY product_id),
i AS (SELECT product_id, sum(quantity_on_hand) AS q FROM inventory GROUP BY product_id)
SELECT product_id, CAST(q AS BIGINT) AS quantity_on_hand, CAST(coalesce(n, 0) AS BIGINT) AS units_sold,
       CASE WHEN q <= 0 THEN CAST(0 AS DECIMAL(38,2))
            WHEN n > 0 THEN CAST(CAST((2 * q * 30 * 100 + n) // (2 * n) AS DECIMAL(36,0)) / 100 AS DECIMAL(38,2)) END AS days_left
FROM i LEFT JOIN s USING (product_id)
