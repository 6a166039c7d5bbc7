SELECT to_timestamp(pane * 300) AS window_start, len(scores) AS n_predictions,
       [len([p FOR p IN scores IF p <= edge / 100]) FOR edge IN range(5, 101, 5)] AS cumulative_counts,
       list_sum(scores) AS probability_sum
FROM (SELECT pane, list(probability) AS scores FROM {{prediction_events}} GROUP BY pane)
