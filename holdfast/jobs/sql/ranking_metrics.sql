SELECT model_name, split_name, n_positive, n_negative, roc_auc, pr_auc
FROM {{split_quality}} WHERE n_positive + n_negative > 0
