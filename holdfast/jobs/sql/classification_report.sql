WITH classes AS (
    SELECT model_name, split_name, class::VARCHAR AS report_row,
           coalesce(avg((churn = class)::INT) FILTER (prediction = class), 0) AS precision_score,
           coalesce(avg((prediction = class)::INT) FILTER (churn = class), 0) AS recall,
           if(recall = 0, 0, 2 * precision_score * recall / (precision_score + recall)) AS f1,
           count(*) FILTER (churn = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM model_scores) GROUP BY model_name, split_name, class)
FROM classes
UNION ALL
SELECT model_name, split_name, 'macro', avg(precision_score), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY ALL
UNION ALL
SELECT model_name, split_name, 'weighted', weighted_avg(precision_score, support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY ALL
