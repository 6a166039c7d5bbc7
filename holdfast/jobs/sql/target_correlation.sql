SELECT column_name AS feature, count(value) AS n_pairs, nullif(corr(value, churn), 'nan'::DOUBLE) AS correlation,
       row_number() OVER (ORDER BY round(correlation, 9) DESC NULLS LAST, column_name)::INT AS rank_no
FROM {{snapshot_numbers}} GROUP BY column_name
