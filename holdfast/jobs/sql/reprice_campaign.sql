WITH counted AS (
    SELECT model_name, threshold_pct, count(*) FILTER (probability >= threshold_pct / 100) AS contacted,
           count(*) FILTER (probability >= threshold_pct / 100 AND churn = 1) AS tp
    FROM (SELECT *, unnest(range(10, 91))::INT AS threshold_pct FROM model_scores
          WHERE split_name = 'test' AND probability IS NOT NULL)
    GROUP BY ALL),
priced AS (
    SELECT *, (value_retained * tp - action_cost * contacted)::DOUBLE AS net_value
    FROM (SELECT *, unnest([50, 100, 200]) AS action_cost
          FROM (SELECT *, unnest([250, 500, 1000]) AS value_retained FROM counted))),
best AS (
    FROM priced
    QUALIFY row_number() OVER (PARTITION BY value_retained, action_cost, model_name ORDER BY net_value DESC, threshold_pct) = 1),
unchanged AS (
    FROM priced SEMI JOIN (FROM best WHERE value_retained = 500 AND action_cost = 50) USING (model_name, threshold_pct))
SELECT value_retained, action_cost, model_name, best.threshold_pct AS best_threshold_pct, best.contacted, best.tp,
       best.net_value, best.net_value - unchanged.net_value AS retuning_gain,
       best.net_value > 0
       AND row_number() OVER (PARTITION BY value_retained, action_cost ORDER BY best.net_value DESC, model_name) = 1 AS is_champion
FROM best JOIN unchanged USING (value_retained, action_cost, model_name)
