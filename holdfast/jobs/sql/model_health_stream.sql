WITH events AS {{prediction_events}},
sums AS (
    SELECT boundary, count(*) FILTER (age <= 12) AS n_1h, count(age) AS n_24h,
           count(*) FILTER (age <= 12 AND prediction = 1) AS churners_1h, count(*) FILTER (prediction = 1) AS churners_24h,
           count(*) FILTER (age <= 12 AND gender = 'unknown') + count(*) FILTER (age <= 12 AND plan_type IN ('unknown', 'outro')) AS unknowns,
           count(*) FILTER (age <= 12 AND risk_level = 'high') AS high_risks, greatest(n_1h, 1) AS h, greatest(n_24h, 1) AS d
    FROM (SELECT unnest(range(min(pane) + 1, max(pane) + 2)) AS boundary FROM events)
    LEFT JOIN (SELECT *, unnest(range(1, 289)) AS age FROM events) ON boundary = pane + age
    GROUP BY boundary)
SELECT to_timestamp(boundary * 300) AS as_of, n_1h, n_24h, churners_1h / h AS churn_rate_1h, churners_24h / d AS churn_rate_24h,
       unknowns / (2 * h) AS unknown_share, high_risks / h AS high_risk_share,
       100 * abs(churners_1h * d - churners_24h * h) > 15 * h * d AS rate_gate,
       10 * unknowns > 2 * h AS unknown_gate, 10 * high_risks > 6 * h AS risk_gate,
       ['ok', 'attention', 'alert', 'retrain'][1 + rate_gate::INT + unknown_gate::INT + risk_gate::INT] AS health
FROM sums
