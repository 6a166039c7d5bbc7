WITH cells AS (
    FROM (SELECT 'train' AS dataset, COLUMNS('^(monthly_charges|data_gb_monthly|support_calls_90d|days_past_due)$')::DOUBLE
          FROM {{repaired_snapshot}}
          UNION ALL BY NAME
          SELECT 'production' AS dataset, monthly_charges, data_gb_monthly, support_calls_90d, days_past_due
          FROM {{cleaned_base}})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (dataset))))),
filled AS (
    SELECT dataset, column_name,
           coalesce(value, median(value) FILTER (dataset = 'train') OVER (PARTITION BY column_name), 0) AS number
    FROM cells),
fences AS (
    SELECT column_name, quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.75) AS q3,
           round(q1 - 1.5 * nullif(q3 - q1, 0), 9) AS lower_fence, round(q3 + 1.5 * nullif(q3 - q1, 0), 9) AS upper_fence
    FROM filled WHERE dataset = 'train' GROUP BY column_name)
SELECT dataset, column_name, lower_fence, upper_fence, count(*) AS n_rows,
       count(*) FILTER (number < lower_fence) AS n_raised, count(*) FILTER (number > upper_fence) AS n_lowered,
       avg(least(greatest(number, lower_fence), upper_fence)) AS mean_after
FROM filled JOIN fences USING (column_name) GROUP BY ALL
