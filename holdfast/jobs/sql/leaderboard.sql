WITH scored AS (
    SELECT {'segment': unnest(['ALL', coalesce(plan_type, 'unknown')]), 'model_name': model_name} AS grp,
           model_scores.churn, prediction, probability
    FROM model_scores LEFT JOIN {{cleaned_snapshot}} USING (customer_id) WHERE split_name = 'test'),
ranked AS (
    SELECT grp.*, n_rows, accuracy, f1, roc_auc, pr_auc, net_value,
           row_number() OVER (PARTITION BY grp.segment ORDER BY round(roc_auc, 9) DESC NULLS LAST, grp.model_name)::INT AS auc_rank
    FROM {{quality}})
SELECT *, net_value > 0 AND row_number() OVER (PARTITION BY segment ORDER BY net_value DESC, auc_rank) = 1 AS is_champion
FROM ranked
