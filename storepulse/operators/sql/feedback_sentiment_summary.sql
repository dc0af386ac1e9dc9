-- Every product with rating buckets and exact r2 mean rating.
WITH agg AS (
  SELECT product_id, count(*) AS n, count(*) FILTER (WHERE rating >= 4) AS pos,
         count(*) FILTER (WHERE rating = 3) AS neu, count(*) FILTER (WHERE rating <= 2) AS neg,
         sum(rating) AS rs, count(rating) AS rn, max(feedback_date) AS latest
  FROM customer_feedback WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT p.product_id, p.product_name, p.category,
       CAST(coalesce(a.n, 0) AS BIGINT) AS feedback_count,
       CAST(coalesce(a.pos, 0) AS BIGINT) AS positive_count,
       CAST(coalesce(a.neu, 0) AS BIGINT) AS neutral_count,
       CAST(coalesce(a.neg, 0) AS BIGINT) AS negative_count,
       CAST(sign(CAST(a.rs AS HUGEINT)) * ((2 * abs(CAST(a.rs AS HUGEINT)) * 100 + a.rn) // (2 * nullif(a.rn, 0))) * 0.01 AS DECIMAL(38,2)) AS average_rating,
       a.latest AS latest_feedback_date
FROM products p LEFT JOIN agg a USING (product_id)
