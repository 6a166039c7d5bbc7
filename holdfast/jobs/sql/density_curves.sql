WITH numbers AS (FROM {{key_numbers}} WHERE value IS NOT NULL),
grid AS (
    SELECT column_name, unnest(range(200)) AS point_no, min(value) AS low, max(value) AS high,
           stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
    FROM numbers GROUP BY column_name HAVING low < high)
SELECT column_name, point_no::INT AS point_no, grid_value, bandwidth,
       avg(exp(-pow((grid_value - value) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density
FROM (SELECT *, low + point_no * (high - low) / 199 AS grid_value FROM grid) JOIN numbers USING (column_name)
GROUP BY ALL
