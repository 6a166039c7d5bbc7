WITH placed AS (
    SELECT *, probability >= bin_no * 0.1::DOUBLE AND (probability < (bin_no + 1) * 0.1::DOUBLE OR bin_no = 9) AS inside
    FROM (SELECT *, unnest(range(10))::INT AS bin_no FROM model_scores WHERE probability IS NOT NULL))
SELECT model_name, split_name, bin_no, (bin_no + 0.5) / 10 AS bin_center, count(*) FILTER (inside) AS n_rows,
       coalesce(avg(probability) FILTER (inside), 0) AS mean_probability, coalesce(avg(churn) FILTER (inside), 0) AS positive_share
FROM placed GROUP BY ALL
