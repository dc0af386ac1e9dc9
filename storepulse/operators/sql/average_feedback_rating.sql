-- r2 mean of per-product r2 average ratings (rated products only).
WITH agg AS (
  SELECT product_id, sum(rating) AS rs, count(rating) AS rn
  FROM customer_feedback WHERE product_id IS NOT NULL GROUP BY product_id
), per_product AS (
  SELECT CAST(sign(CAST(a.rs AS HUGEINT)) * ((2 * abs(CAST(a.rs AS HUGEINT)) * 100 + a.rn) // (2 * nullif(a.rn, 0))) AS HUGEINT) AS cents
  FROM agg a JOIN products p USING (product_id)
), tot AS (
  SELECT sum(cents) AS s, count(cents) AS n FROM per_product
)
SELECT CAST(sign(s) * ((2 * abs(s) + n) // (2 * nullif(n, 0))) * 0.01 AS DECIMAL(38,2)) AS average_feedback_rating FROM tot
