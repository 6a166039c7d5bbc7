SELECT prediction_id, logged_at, model_version, prediction::INT AS prediction, probability, actual_churn, submitted_at,
       count(*) OVER (PARTITION BY prediction_id) AS n_reports
FROM {{distinct_predictions}} JOIN {{accepted_feedback}} USING (prediction_id)
WHERE actual_churn IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY submitted_at DESC, submission_id DESC) = 1
