WITH scored AS (
    SELECT 0 AS grp, churn, risk_probability AS probability
    FROM {{risk_scorecard}} JOIN {{cleaned_snapshot}} USING (customer_id))
SELECT * EXCLUDE (grp, n_rows) FROM {{sweep}}
