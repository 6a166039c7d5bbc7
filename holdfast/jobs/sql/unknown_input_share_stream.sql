SELECT window_end, count(*) AS n_predictions, avg((gender = 'unknown')::INT) AS unknown_gender_share,
       avg((plan_type IN ('unknown', 'outro'))::INT) AS unknown_plan_share
FROM (SELECT *, to_timestamp((pane + unnest([1, 2])) * 300) AS window_end FROM {{prediction_events}})
GROUP BY ALL
