SELECT run_id, run_name, row_number() OVER (ORDER BY net_value DESC, roc_auc DESC NULLS LAST, run_id) AS rank_no,
       net_value, roc_auc, pr_auc, f1, accuracy, coalesce(dataset_version, 'unknown') AS dataset_version, rank_no = 1 AS is_champion
FROM {{flat_runs}} WHERE experiment_id != '0' AND net_value > 0
