-- Feedback rows repeating an earlier row's content, with the smallest id of the group.
WITH g AS (
  SELECT feedback_id,
         min(feedback_id) OVER (PARTITION BY customer_id, product_id, feedback_type, rating,
                                             feedback_text, feedback_date) AS original_feedback_id
  FROM customer_feedback
)
SELECT feedback_id, original_feedback_id FROM g WHERE feedback_id <> original_feedback_id
