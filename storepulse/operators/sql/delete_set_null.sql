-- Feedback after deleting old customers and inactive products: references become NULL.
SELECT f.feedback_id,
       CASE WHEN f.customer_id IN (SELECT customer_id FROM customers
                                   WHERE created_at < TIMESTAMPTZ '2023-02-01 00:00:00+00')
            THEN NULL ELSE f.customer_id END AS customer_id,
       CASE WHEN f.product_id IN (SELECT product_id FROM products WHERE is_active = false)
            THEN NULL ELSE f.product_id END AS product_id,
       f.rating
FROM customer_feedback f
