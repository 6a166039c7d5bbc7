SELECT model_name,
       max(parity_gap) FILTER (attribute = 'gender') AS gender_gap,
       max(parity_gap) FILTER (attribute = 'age_group') AS age_group_gap,
       max(parity_gap) FILTER (attribute = 'region') AS region_gap,
       max(parity_gap) FILTER (attribute = 'plan_type') AS plan_type_gap,
       net_value
FROM {{fairness_gaps}} JOIN {{campaign_value}} USING (model_name)
WHERE split_name = 'test' GROUP BY ALL
