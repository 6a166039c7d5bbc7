SELECT cycle_month, customer_id, round(p, 4) AS churn_probability, (p >= 0.5)::INT AS prediction,
       if(p >= 0.7, 'high', if(p >= 0.4, 'medium', 'low')) AS risk_level, 'linear_v1' AS model_version
FROM (SELECT cycle_month, customer_id, 1 / (1 + exp(-max(intercept) - sum(weight * x))) AS p FROM {{encoded_base}} GROUP BY ALL)
