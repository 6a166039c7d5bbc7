SELECT coalesce(plan_type, 'ALL') AS plan_type, coalesce(gender, 'ALL') AS gender, coalesce(risk_level, 'ALL') AS risk_level,
       count(*) AS n_predictions, sum(prediction)::BIGINT AS n_churners
FROM {{prediction_events}}
GROUP BY GROUPING SETS ((plan_type, gender, risk_level), (gender), (plan_type), ())
HAVING n_predictions > 0
