WITH scoped AS (
    SELECT 'all' AS scope, * FROM {{flat_runs}} WHERE experiment_id != '0'
    UNION ALL
    SELECT 'experiment/' || experiment_id, * FROM {{flat_runs}}),
champions AS (
    SELECT scope, metric, if(metric = 'roc_auc', 'net_value', 'roc_auc') AS tiebreaker,
           count(*) OVER (PARTITION BY scope, metric) AS n_candidates, run_id, run_name, reading AS metric_value,
           if(metric = 'roc_auc', net_value, roc_auc) AS tiebreaker_value, net_value
    FROM scoped JOIN {{run_readings}} USING (run_id)
    WHERE metric IN ('net_value', 'roc_auc', 'pr_auc', 'f1', 'accuracy') AND reading > 0
    QUALIFY row_number() OVER (PARTITION BY scope, metric ORDER BY reading DESC, tiebreaker_value DESC NULLS LAST, run_id) = 1)
SELECT champions.*, by_value.net_value - champions.net_value AS value_forgone
FROM champions LEFT JOIN (FROM champions WHERE metric = 'net_value') AS by_value USING (scope)
