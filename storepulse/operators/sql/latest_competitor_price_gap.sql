-- Latest observation per product and competitor name against our price.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id, competitor_name
                               ORDER BY checked_at DESC, competitor_price_id DESC) AS rn
  FROM competitor_prices
)
SELECT r.product_id, r.competitor_name, r.checked_at, p.unit_price AS our_price, r.competitor_price,
       CAST(p.unit_price - r.competitor_price AS DECIMAL(38,2)) AS price_difference,
       CASE WHEN p.unit_price < r.competitor_price THEN 'we_are_cheaper'
            WHEN p.unit_price > r.competitor_price THEN 'competitor_is_cheaper'
            ELSE 'same_price' END AS price_position
FROM ranked r JOIN products p USING (product_id) WHERE r.rn = 1
