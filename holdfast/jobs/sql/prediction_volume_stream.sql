SELECT to_timestamp(pane * 300) AS window_start, dimension, segment, count(*) AS n_predictions, n_predictions / 300 AS per_second,
       n_predictions / sum(n_predictions) OVER (PARTITION BY pane, dimension) AS share
FROM (UNPIVOT {{prediction_events}} ON risk_level, gender, plan_type INTO NAME dimension VALUE segment)
GROUP BY pane, dimension, segment
