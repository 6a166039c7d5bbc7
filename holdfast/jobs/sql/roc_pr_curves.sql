SELECT DISTINCT model_name, probability AS threshold,
       sum(churn) OVER from_top::BIGINT AS tp, sum(1 - churn) OVER from_top::BIGINT AS fp,
       tp / nullif(sum(churn) OVER model, 0) AS tpr, fp / nullif(sum(1 - churn) OVER model, 0) AS fpr,
       tp / (tp + fp) AS precision_score, avg(churn) OVER model AS prevalence
FROM model_scores WHERE split_name = 'test' AND probability IS NOT NULL
WINDOW model AS (PARTITION BY model_name), from_top AS (PARTITION BY model_name ORDER BY probability DESC)
