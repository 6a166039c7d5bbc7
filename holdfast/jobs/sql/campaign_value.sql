SELECT model_name, split_name, n_rows, tp, fp, tp + fp AS contacted, 500 * tp::DOUBLE AS gross_value,
       50 * contacted::DOUBLE AS total_cost, net_value, net_value / n_rows AS value_per_customer
FROM {{split_quality}}
