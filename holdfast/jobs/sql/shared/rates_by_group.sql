-- Selection and error rates of the table `people`, for each value of its column `grp` and each sensitive group.
SELECT grp, attribute, group_value, count(*) AS n_rows, avg(prediction) AS selection_rate,
       coalesce(avg(prediction) FILTER (churn = 1), 0) AS tpr, coalesce(avg(1 - prediction) FILTER (churn = 1), 0) AS fnr,
       coalesce(avg(prediction) FILTER (churn = 0), 0) AS fpr, coalesce(avg(1 - prediction) FILTER (churn = 0), 0) AS tnr
FROM {{sensitive_groups}} GROUP BY ALL
