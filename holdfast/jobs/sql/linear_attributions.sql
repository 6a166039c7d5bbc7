SELECT cycle_month, customer_id, input_index, weight * (x - avg(x) OVER (PARTITION BY input_index)) AS attribution
FROM {{encoded_base}}
