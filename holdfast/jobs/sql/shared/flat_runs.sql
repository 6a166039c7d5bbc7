SELECT * EXCLUDE (params, metrics), [entry.setting FOR entry IN params IF entry.param = 'dataset_version'][1] AS dataset_version
FROM model_runs
LEFT JOIN (PIVOT {{run_readings}}
           ON metric IN ('accuracy', 'f1', 'roc_auc', 'pr_auc', 'net_value', 'dp_diff_gender', 'eo_diff_gender')
           USING first(reading) GROUP BY run_id) USING (run_id)
