-- The campaign at each threshold for the table `scored`, for each value of its column `grp`.
SELECT grp, count(*) AS n_rows, threshold_pct,
       count(*) FILTER (probability >= threshold_pct / 100 AND churn = 1) AS tp,
       count(*) FILTER (probability >= threshold_pct / 100 AND churn = 0) AS fp,
       count(*) FILTER (probability < threshold_pct / 100 AND churn = 1) AS fn,
       tp + fp AS contacted, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1,
       (500 * tp - 50 * contacted)::DOUBLE AS net_value, net_value / n_rows AS value_per_customer,
       row_number() OVER (PARTITION BY grp ORDER BY net_value DESC, threshold_pct) = 1 AS is_best
FROM (SELECT *, unnest(range(10, 91, 5))::INT AS threshold_pct FROM scored WHERE probability IS NOT NULL)
GROUP BY grp, threshold_pct
