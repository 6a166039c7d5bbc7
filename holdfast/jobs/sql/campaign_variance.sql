WITH outcomes AS (
    SELECT cycle_month, customer_id, first(churn ORDER BY reported_at DESC, outcome_id DESC) AS churn
    FROM cycle_outcomes WHERE churn IN (0, 1) GROUP BY ALL),
labelled AS (SELECT *, churn_probability AS p FROM {{monthly_scores}} JOIN outcomes USING (cycle_month, customer_id)),
measures(cycle_month, measure, expected, realised, warning, critical) AS (
    SELECT cycle_month, 'churn_rate', avg(p), avg(churn), 0.10, 0.20 FROM labelled GROUP BY ALL
    UNION ALL
    SELECT cycle_month, 'net_value', sum(prediction * (500 * p - 50)), sum(prediction * (500 * churn - 50)), 0.10, 0.25
    FROM labelled GROUP BY ALL
    UNION ALL
    SELECT cycle_month, 'tp_fp_ratio', sum(prediction * p) / nullif(sum(prediction * (1 - p)), 0),
           sum(prediction * churn) / nullif(sum(prediction * (1 - churn)), 0), 0.15, 0.30
    FROM labelled GROUP BY ALL
    UNION ALL
    SELECT cycle_month, 'contact_share',
           (SELECT avg(prediction) FROM labelled earlier WHERE earlier.cycle_month = now.cycle_month - INTERVAL 1 MONTH),
           avg(prediction), 0.20, 0.40
    FROM labelled now GROUP BY cycle_month),
compared AS (
    SELECT *, realised / nullif(expected, 0) - 1 AS deviation,
           round(if(measure = 'net_value', -deviation, abs(deviation)), 9) AS size
    FROM measures)
SELECT cycle_month, measure, expected, realised, deviation,
       CASE WHEN size > critical THEN 'critical' WHEN size > warning THEN 'warning' WHEN size IS NOT NULL THEN 'ok' END AS alert_level
FROM compared
