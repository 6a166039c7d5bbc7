WITH events AS (SELECT pane, len([e FOR e IN range(5, 96, 5) IF probability > e / 100]) AS bucket FROM {{prediction_events}}),
reached AS (SELECT *, pane + unnest(range(1, span + 1)) AS boundary FROM (SELECT *, unnest([12, 288]) AS span FROM events)),
buckets AS (
    SELECT {'boundary': boundary, 'span': span} AS grp, unnest([50, 90]) AS pct, bucket / 20 AS low,
           if(bucket < 19, (bucket + 1) / 20, NULL) AS high, count(*) AS n
    FROM reached GROUP BY boundary, span, bucket)
SELECT to_timestamp(grp.boundary * 300) AS as_of, pct AS quantile_pct, max(value) FILTER (grp.span = 12) AS value_1h,
       max(value) FILTER (grp.span = 288) AS value_24h, round(abs(value_1h - value_24h), 9) AS shift,
       if(shift >= 0.2, 'critical', if(shift >= 0.1, 'warning', 'ok')) AS alert_level
FROM {{bucket_quantiles}} GROUP BY as_of, pct HAVING value_1h IS NOT NULL
