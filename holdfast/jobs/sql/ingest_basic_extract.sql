WITH tokens AS (
    SELECT line_no, regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS tokens
    FROM basic_extract
    WHERE regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){22}')),
fields AS (
    SELECT line_no, [if(field IN ('', 'NA', 'N/A', 'NaN', 'nan', 'None', 'NULL', 'null'), NULL, field)
                     FOR field IN [if(token LIKE '"%', replace(token[2:-2], '""', '"'), token) FOR token IN tokens]] AS f,
           [try_cast(field AS DOUBLE) FOR field IN f] AS x
    FROM tokens)
SELECT line_no, f[1] AS customer_id, x[2]::INT AS age, f[3] AS gender, f[4] AS region, f[5] AS contract,
       f[6] AS internet_service, x[7]::INT AS has_tv, x[8]::INT AS has_fixed, x[9]::INT AS tenure_months,
       x[10]::INT AS minutes_monthly, x[11] AS data_gb_monthly, x[12]::INT AS sms_monthly, x[13] AS usage_delta_pct,
       x[14] AS monthly_charges, x[15] AS total_charges, x[16]::INT AS default_flag, x[17]::INT AS days_past_due,
       x[18]::INT AS support_calls_30d, x[19]::INT AS support_calls_90d, x[20]::INT AS complaints_30d,
       x[21]::INT AS tickets_open_30d, x[22]::INT AS churn
FROM fields
WHERE f[1] IS NOT NULL AND list_bool_and([
    f[i] IS NULL OR (regexp_full_match(f[i], '-?\d+(\.\d+)?')
                     AND (i IN (11, 13, 14, 15) OR (x[i] = floor(x[i]) AND x[i] BETWEEN -2147483648 AND 2147483647)))
    FOR i IN [2] || range(7, 23)])
