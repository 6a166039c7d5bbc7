SELECT model_name, split_name, n_rows, tn, fp, fn, tp, accuracy, f1, (tp + fp) / n_rows AS positive_rate
FROM {{split_quality}}
