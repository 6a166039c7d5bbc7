WITH placed AS (
    SELECT *, count(*) OVER model AS n, sum(churn) OVER model AS churners,
           row_number() OVER (model ORDER BY probability DESC, customer_id, churn) AS place
    FROM model_scores WHERE probability IS NOT NULL WINDOW model AS (PARTITION BY model_name, split_name))
SELECT model_name, split_name, top_pct, count(*) AS n_selected, sum(churn)::BIGINT AS n_hits, avg(churn) AS precision_score,
       sum(churn) / nullif(max(churners), 0) AS recall, min(probability) AS cutoff
FROM (SELECT *, unnest([10, 20]) AS top_pct FROM placed)
WHERE (place - 1) * 100 < n * top_pct
GROUP BY ALL
