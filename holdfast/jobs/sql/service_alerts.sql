WITH requests AS (
    SELECT *, floor(epoch_us(logged_at) / 300e6) * 300 AS pane, floor(pane / 3600) * 3600 AS hour, floor(pane / 86400) * 86400 AS day
    FROM request_log),
measured(rule_name, start, n_requests, observed, alert_limit) AS (
    SELECT 'predict_p99', pane, count(*), quantile_cont(latency_ms, 0.99), 500 FROM requests WHERE endpoint = '/predict' GROUP BY pane
    UNION ALL SELECT 'predict_p50', pane, count(*), median(latency_ms), 100 FROM requests WHERE endpoint = '/predict' GROUP BY pane
    UNION ALL SELECT 'server_errors', pane, count(*), count_if(status_code // 100 = 5) / count(*), 0.01 FROM requests GROUP BY pane
    UNION ALL SELECT 'invalid_input', hour, count(*), count_if(status_code = 422) / count(*), 0.05 FROM requests GROUP BY hour
    UNION ALL SELECT 'median_latency', day, count(*), median(latency_ms), 50 FROM requests GROUP BY day
    UNION ALL SELECT 'uptime', day, count(*), count_if(status_code = 200) / count(*), 0.995
              FROM requests WHERE endpoint = '/health' GROUP BY day)
SELECT rule_name, to_timestamp(start) AS window_start, n_requests, observed, alert_limit::DOUBLE AS alert_limit
FROM measured WHERE if(rule_name = 'uptime', observed < alert_limit, observed > alert_limit)
