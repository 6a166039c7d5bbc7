-- Confusion counts, areas and net value of the table `scored`, for each value of its column `grp`.
WITH placed AS (
    SELECT *,
           sum(churn) OVER from_top / count(*) OVER from_top AS precision_here,
           rank() OVER (PARTITION BY grp ORDER BY probability NULLS LAST)
           + (count(*) OVER (PARTITION BY grp, probability) - 1) / 2 AS mid_rank,
           churn = 1 AND probability IS NOT NULL AS is_positive
    FROM scored WINDOW from_top AS (PARTITION BY grp ORDER BY probability DESC NULLS LAST))
SELECT grp, count(*) AS n_rows,
       count(*) FILTER (churn = 0 AND prediction = 0) AS tn, count(*) FILTER (churn = 0 AND prediction = 1) AS fp,
       count(*) FILTER (churn = 1 AND prediction = 0) AS fn, count(*) FILTER (churn = 1 AND prediction = 1) AS tp,
       (tp + tn) / n_rows AS accuracy, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1, (450 * tp - 50 * fp)::DOUBLE AS net_value,
       count(*) FILTER (is_positive) AS n_positive, count(probability) - n_positive AS n_negative,
       (avg(mid_rank) FILTER (is_positive) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS roc_auc,
       avg(precision_here) FILTER (is_positive) AS pr_auc
FROM placed GROUP BY grp
