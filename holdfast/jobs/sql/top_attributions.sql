SELECT cycle_month,
       row_number() OVER (PARTITION BY cycle_month ORDER BY round(avg(abs(attribution)), 9) DESC, input_index)::INT AS rank_no,
       input_index, feature, category, avg(abs(attribution)) AS mean_abs_attribution, avg(attribution) AS mean_attribution
FROM (SELECT *, weight * (x - avg(x) OVER (PARTITION BY input_index)) AS attribution FROM {{encoded_base}})
GROUP BY cycle_month, input_index, feature, category
QUALIFY rank_no <= 10
