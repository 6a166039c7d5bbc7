WITH numbers AS {{snapshot_numbers}},
limits AS (
    SELECT column_name, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS deviation,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
           round(q1 - 1.5 * (q3 - q1), 9) AS lower_fence, round(q3 + 1.5 * (q3 - q1), 9) AS upper_fence
    FROM numbers GROUP BY column_name)
SELECT column_name, n_values, q1, q3, lower_fence, upper_fence,
       count(*) FILTER (value NOT BETWEEN lower_fence AND upper_fence) AS n_iqr_outliers,
       100 * n_iqr_outliers / n_values AS iqr_outlier_pct,
       count(*) FILTER (deviation > 0 AND abs(value - mean) > 3 * deviation) AS n_z_outliers,
       100 * n_z_outliers / n_values AS z_outlier_pct
FROM numbers JOIN limits USING (column_name)
GROUP BY column_name, n_values, q1, q3, lower_fence, upper_fence
HAVING n_iqr_outliers > 0
