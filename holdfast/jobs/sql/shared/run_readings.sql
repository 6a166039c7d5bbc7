-- Each run's last reading of each metric.
SELECT run_id, metric, nullif(last(reading ORDER BY place), 'nan'::DOUBLE) AS reading
FROM (SELECT run_id, unnest(range(len(metrics))) AS place, unnest(metrics, recursive := true) FROM model_runs)
GROUP BY ALL
