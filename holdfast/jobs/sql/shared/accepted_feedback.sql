SELECT DISTINCT * FROM feedback_submissions
WHERE prediction_id IS NOT NULL AND feedback_type IS NOT NULL AND coalesce(rating, 1) BETWEEN 1 AND 5
