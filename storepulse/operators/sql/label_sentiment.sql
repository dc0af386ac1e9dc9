-- Sentiment of every stored feedback row from its rating alone.
SELECT feedback_id, rating,
       CASE WHEN rating >= 4 THEN 'positive' WHEN rating = 3 THEN 'neutral'
            WHEN rating <= 2 THEN 'negative' END AS sentiment_label
FROM customer_feedback
