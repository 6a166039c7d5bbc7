-- The table `uncleaned` after the standard value rules.
WITH normalized AS (
    SELECT * REPLACE (
        lower(regexp_replace(gender, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS gender,
        lower(regexp_replace(plan_type, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS plan_type,
        lower(regexp_replace(payment_method, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS payment_method)
    FROM uncleaned)
SELECT * REPLACE (
        if(gender NOT IN ('', 'nan'), gender, 'unknown') AS gender,
        if(plan_type NOT IN ('', 'nan', 'desconhecido', '??'), plan_type, 'unknown') AS plan_type,
        if(payment_method IN ('boleto', 'debito', 'card', 'pix'), payment_method, 'unknown') AS payment_method,
        if(age < 18, 18, if(age > 100, 100, age)) AS age,
        if(monthly_charges < 0, 0, monthly_charges) AS monthly_charges,
        if(avg_signal_quality < 0, 0, if(avg_signal_quality > 5, 5, avg_signal_quality)) AS avg_signal_quality,
        if(call_drop_rate < 0, 0, if(call_drop_rate > 1, 1, call_drop_rate)) AS call_drop_rate,
        if(nps_score < 0, 0, if(nps_score > 10, 10, nps_score)) AS nps_score,
        if(csat_score < 1, 1, if(csat_score > 5, 5, csat_score)) AS csat_score),
    CASE WHEN age IS NULL OR age NOT BETWEEN 0 AND 120 THEN 'unknown'
         WHEN age > 54 THEN '55+' WHEN age > 44 THEN '45-54' WHEN age > 34 THEN '35-44'
         WHEN age > 24 THEN '25-34' ELSE '<25' END AS age_group
FROM normalized
