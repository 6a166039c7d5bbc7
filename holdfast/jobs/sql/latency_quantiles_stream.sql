WITH requests AS (
    SELECT {'window_start': to_timestamp(floor(epoch_us(logged_at) / 300e6) * 300), 'endpoint': endpoint} AS grp, latency_ms,
           [5, 10, 25, 50, 100, 250, 500, 1000, 2500] AS edges
    FROM request_log),
buckets AS (
    SELECT *, unnest([50, 95, 99]) AS pct
    FROM (SELECT grp, coalesce(list_max([e FOR e IN edges IF e < latency_ms]), 0) AS low,
                 list_min([e FOR e IN edges IF e >= latency_ms]) AS high, count(*) AS n
          FROM requests GROUP BY ALL))
SELECT grp.*, n_requests, mean_ms, q[1] AS p50_ms, q[2] AS p95_ms, q[3] AS p99_ms
FROM (FROM (SELECT grp, count(*) AS n_requests, avg(latency_ms) AS mean_ms FROM requests GROUP BY grp)
      JOIN (SELECT grp, list(value ORDER BY pct) AS q FROM {{bucket_quantiles}} GROUP BY grp) USING (grp))
