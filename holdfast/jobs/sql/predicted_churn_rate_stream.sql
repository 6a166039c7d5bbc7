SELECT window_end, dimension, segment, count(*) AS n_predictions, sum(prediction)::BIGINT AS n_churners, avg(prediction) AS churn_rate
FROM (UNPIVOT (SELECT *, 'ALL' AS overall, to_timestamp((pane + unnest(range(1, 13))) * 300) AS window_end FROM {{prediction_events}})
      ON overall, gender, plan_type INTO NAME dimension VALUE segment)
GROUP BY ALL
