SELECT model_version, count(*) AS n_predictions, count(*) FILTER (risk_level = 'high') AS n_high,
       count(*) FILTER (risk_level = 'medium') AS n_medium, count(*) FILTER (risk_level = 'low') AS n_low,
       avg(probability) AS mean_probability, stddev_pop(probability) AS std_probability
FROM {{prediction_events}} GROUP BY ALL
