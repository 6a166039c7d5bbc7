WITH labelled AS (SELECT *, (logged_at AT TIME ZONE 'UTC')::DATE AS day, actual_churn AS churn FROM {{prediction_outcomes}}),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS grp FROM labelled),
scored AS (FROM days JOIN labelled ON day BETWEEN grp - 29 AND grp)
SELECT grp AS report_day, coalesce(n_rows, 0) AS n_predictions, roc_auc, f1, pr_auc,
       ['ok', 'warning', 'critical'][1 + (round(roc_auc, 9) < 0.82)::INT + (round(roc_auc, 9) < 0.78)::INT] AS roc_auc_level,
       ['ok', 'warning', 'critical'][1 + (round(f1, 9) < 0.70)::INT + (round(f1, 9) < 0.65)::INT] AS f1_level,
       ['ok', 'warning', 'critical'][1 + (round(pr_auc, 9) < 0.80)::INT + (round(pr_auc, 9) < 0.75)::INT] AS pr_auc_level,
       count(*) FILTER (roc_auc_level = 'critical') OVER (ORDER BY grp ROWS 6 PRECEDING) = 7 AS retrain_trigger
FROM days LEFT JOIN {{quality}} USING (grp)
