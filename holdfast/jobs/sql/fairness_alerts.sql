WITH uncleaned AS (
    SELECT date_trunc('month', served.logged_at AT TIME ZONE 'UTC')::DATE AS grp, actual_churn AS churn, served.prediction,
           input_features.*, NULL::VARCHAR AS payment_method, NULL::DOUBLE AS csat_score
    FROM {{prediction_outcomes}} JOIN {{distinct_predictions}} served USING (prediction_id)),
people AS {{value_rules}},
limits(attribute, measure, gap_limit) AS (
    VALUES ('gender', 'parity', 0.10), ('age_group', 'parity', 0.15), ('region', 'parity', 0.20), ('plan_type', 'parity', 0.35),
           ('gender', 'equalized_odds', 0.10), ('age_group', 'equalized_odds', 0.15))
SELECT grp AS month_start, attribute, measure, sum(n_rows)::BIGINT AS n_predictions,
       if(measure = 'parity', max(selection_rate) - min(selection_rate), greatest(max(tpr) - min(tpr), max(fpr) - min(fpr))) AS gap,
       gap_limit::DOUBLE AS gap_limit, round(gap, 9) > gap_limit AS is_alert
FROM {{rates_by_group}} JOIN limits USING (attribute) GROUP BY grp, attribute, measure, gap_limit
