WITH uncleaned AS (FROM {{repaired_snapshot}} WHERE age IS NOT NULL),
ages AS (SELECT *, quantile_cont(age, [0.25, 0.5, 0.75]) OVER () AS q, count(*) OVER () AS n FROM {{value_rules}}),
bands AS (
    SELECT churn, n, unnest(['decade', 'closed_decades', 'fairness', 'quartiles']) AS strategy,
           unnest([(age // 10 * 10) || 's', if(age > 80, '80+', ((age - 1) // 10 * 10) || 's'), age_group,
                   CASE WHEN age <= q[1] THEN 'Q1' WHEN age <= q[2] THEN 'Q2' WHEN age <= q[3] THEN 'Q3' ELSE 'Q4' END]) AS band
    FROM ages)
SELECT strategy, band, count(*) AS n_customers, count(*) / max(n) AS share, avg(churn) AS churn_rate
FROM bands GROUP BY ALL
