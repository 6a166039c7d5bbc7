SELECT model_name, is_required, count(run_id) OVER (PARTITION BY model_name) AS n_runs, run_id, start_time, roc_auc, net_value
FROM (VALUES ('dummy_stratified', true), ('log_reg', true), ('log_reg_mitigated', true),
             ('random_forest', false), ('gradient_boosting', false), ('mlp', false)) expected(model_name, is_required)
LEFT JOIN {{flat_runs}} ON run_name = model_name
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY start_time DESC NULLS LAST, run_id) = 1
