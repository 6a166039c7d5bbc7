WITH scored AS (SELECT {'model_name': model_name, 'split_name': split_name} AS grp, * FROM model_scores)
SELECT grp.*, * EXCLUDE (grp) FROM {{quality}}
