WITH numbers(series, bins, value) AS (
    SELECT column_name, 40, value FROM {{key_numbers}} WHERE value IS NOT NULL
    UNION ALL SELECT 'age', 40, age FROM subscribers WHERE age IS NOT NULL
    UNION ALL SELECT 'age_valid', 30, age FROM subscribers WHERE age BETWEEN 18 AND 100),
spans AS (
    SELECT series, bins, if(min(value) = max(value), 0.5, 0) AS padding, min(value) - padding AS low,
           (max(value) + padding - low) / bins AS width
    FROM numbers GROUP BY series, bins),
placed AS (
    SELECT series, least(floor(round((value - low) / width, 9)), bins - 1) AS bin_no, value
    FROM numbers JOIN spans USING (series, bins))
SELECT series, bin_no::INT AS bin_no, round(low + bin_no * width, 9) AS lower_edge,
       round(low + (bin_no + 1) * width, 9) AS upper_edge, count(value) AS n_values
FROM (SELECT *, unnest(range(bins)) AS bin_no FROM spans) LEFT JOIN placed USING (series, bin_no)
GROUP BY ALL
