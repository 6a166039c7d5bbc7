WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {{cleaned_snapshot}}) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
    JOIN {{feature_list}} USING (feature)),
filled AS (
    SELECT position, feature, coalesce(median(try_cast(value AS DOUBLE)) OVER (PARTITION BY feature), 0) AS fill_number,
           coalesce(try_cast(value AS DOUBLE), fill_number) AS number
    FROM cells WHERE is_numeric),
inputs AS (
    SELECT position, feature, fill_number, avg(number) AS center, if(min(number) = max(number), 1, stddev_pop(number)) AS spread
    FROM filled GROUP BY ALL
    UNION ALL BY NAME
    SELECT position, feature, value AS category,
           first_value(value) OVER (PARTITION BY feature ORDER BY count(*) DESC, value) AS fill_text
    FROM cells WHERE NOT is_numeric AND value IS NOT NULL GROUP BY position, feature, value)
SELECT (row_number() OVER (ORDER BY position, category) - 1)::INT AS input_index,
       feature, category, fill_number, fill_text, center, spread
FROM inputs
