WITH scores AS (
    SELECT customer_id, cycle_month::TIMESTAMP AT TIME ZONE 'UTC' AS as_of, 'batch' AS origin, model_version,
           churn_probability, NULL AS prediction_id
    FROM {{monthly_scores}}
    UNION ALL
    SELECT customer_id, logged_at, 'online', model_version, probability, prediction_id
    FROM {{distinct_predictions}} WHERE customer_id IS NOT NULL)
SELECT * EXCLUDE (prediction_id), if(churn_probability >= 0.7, 'high', if(churn_probability >= 0.4, 'medium', 'low')) AS risk_level,
       count(prediction_id) OVER (PARTITION BY customer_id) AS n_online
FROM scores
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY as_of DESC, origin DESC, prediction_id DESC) = 1
