WITH people AS (
    SELECT model_name AS grp, model_scores.churn, prediction, gender, age_group, region, plan_type
    FROM model_scores LEFT JOIN {{cleaned_snapshot}} USING (customer_id) WHERE split_name = 'test')
SELECT grp AS model_name, * EXCLUDE (grp) FROM {{rates_by_group}}
