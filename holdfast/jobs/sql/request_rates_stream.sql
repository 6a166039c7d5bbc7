WITH requests AS (
    SELECT to_timestamp(floor(epoch_us(logged_at) / 300e6) * 300) AS window_start, 'ALL' AS overall, status_code::VARCHAR AS status,
           CASE status_code // 100 WHEN 4 THEN '4xx' WHEN 5 THEN '5xx' END AS error_class, http_method || ' ' || endpoint AS route
    FROM request_log)
SELECT window_start, dimension, segment, count(*) AS n_requests, count(*) / 300 AS per_second
FROM (UNPIVOT requests ON overall, status, error_class, route INTO NAME dimension VALUE segment)
GROUP BY ALL
