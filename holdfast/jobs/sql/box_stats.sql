WITH numbers AS (
    SELECT column_name, unnest(['all', churn::VARCHAR]) AS churn_class, value
    FROM {{snapshot_numbers}}
    WHERE value IS NOT NULL AND column_name IN ('data_gb_monthly', 'days_past_due', 'tenure_months', 'monthly_charges',
                                                'usage_delta_pct', 'support_calls_90d', 'nps_score')),
boxes AS (
    SELECT column_name, churn_class, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM numbers GROUP BY ALL),
placed AS (
    SELECT *, value BETWEEN round(q1 - 1.5 * (q3 - q1), 9) AND round(q3 + 1.5 * (q3 - q1), 9) AS inside
    FROM numbers JOIN boxes USING (column_name, churn_class))
SELECT column_name, churn_class, count(*) AS n_values, q1, median(value) AS median_value, q3,
       min(value) FILTER (inside) AS lower_whisker, max(value) FILTER (inside) AS upper_whisker,
       count(*) FILTER (NOT inside) AS n_outliers
FROM placed GROUP BY ALL
