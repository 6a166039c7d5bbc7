SELECT experiment_id, row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC NULLS LAST, run_id)::INT AS recency_no,
       run_id, run_id[:8] AS version_id, run_name, run_status, start_time, accuracy, f1, roc_auc, pr_auc, net_value,
       dataset_version, run_id IN (SELECT run_id FROM {{export_champion}} WHERE is_champion) AS is_champion
FROM {{flat_runs}} QUALIFY recency_no <= 20
