WITH numbers AS {{snapshot_numbers}}
SELECT a.column_name AS feature_a, b.column_name AS feature_b, count(a.value + b.value) AS n_pairs,
       nullif(corr(a.value, b.value), 'nan'::DOUBLE) AS correlation,
       coalesce(abs(correlation) > 0.7, false) AS is_collinear
FROM numbers a JOIN numbers b ON a.row_no = b.row_no AND a.column_name < b.column_name
GROUP BY a.column_name, b.column_name
