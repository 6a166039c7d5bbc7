WITH cells AS (
    SELECT churn, unnest(['plan_type', 'nps_category', 'default_flag', 'churn']) AS dimension,
           unnest([plan_type, nps_category, default_flag::VARCHAR, churn::VARCHAR]) AS segment
    FROM subscribers)
SELECT dimension, segment, count(*) AS n_rows, 100 * n_rows / sum(n_rows) OVER (PARTITION BY dimension) AS share_pct,
       100 * avg(churn) AS churn_pct,
       row_number() OVER (PARTITION BY dimension ORDER BY sum(churn) / count(*) DESC, segment)::INT AS rank_no
FROM cells WHERE segment != ''
GROUP BY dimension, segment
