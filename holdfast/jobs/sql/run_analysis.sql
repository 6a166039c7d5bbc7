WITH latest AS (FROM {{latest_runs}} WHERE n_runs > 0),
readings AS (
    SELECT model_name, metric, reading
    FROM (SELECT *, unnest(['accuracy', 'f1', 'roc_auc', 'pr_auc', 'net_value']) AS metric FROM latest)
    LEFT JOIN {{run_readings}} USING (run_id, metric)),
pairs(comparison, model_name, baseline_name) AS (
    SELECT 'named', 'log_reg', 'dummy_stratified'
    UNION ALL SELECT 'named', unnest(['random_forest', 'gradient_boosting', 'log_reg_mitigated', 'mlp']), 'log_reg'
    UNION ALL SELECT 'best', 'mlp', first(model_name ORDER BY roc_auc DESC, model_name)
              FROM latest WHERE model_name != 'mlp' AND roc_auc IS NOT NULL)
SELECT pairs.*, model.metric, model.reading AS model_value, baseline.reading AS baseline_value, model_value - baseline_value AS delta
FROM pairs
JOIN readings model ON model.model_name = pairs.model_name
JOIN readings baseline ON baseline.model_name = baseline_name AND baseline.metric = model.metric
