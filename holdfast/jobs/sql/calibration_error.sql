FROM (SELECT model_name, split_name, count(probability) AS n_rows, avg(pow(probability - churn, 2)) AS brier_score
      FROM model_scores GROUP BY ALL)
JOIN (SELECT model_name, split_name, weighted_avg(abs(mean_probability - positive_share), n_rows) AS ece
      FROM {{reliability_bins}} GROUP BY ALL) USING (model_name, split_name)
