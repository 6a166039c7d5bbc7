WITH ranked AS (
    SELECT column_name, churn, count(*) OVER (PARTITION BY column_name, value) AS tied,
           rank() OVER (PARTITION BY column_name ORDER BY value) + (tied - 1) / 2 AS mid_rank
    FROM {{key_numbers}} WHERE value IS NOT NULL),
sums AS (
    SELECT column_name AS feature, count(*) FILTER (churn = 0) AS n_stayed, count(*) FILTER (churn = 1) AS n_churned,
           coalesce(sum(mid_rank * (1 - churn)), 0) - n_stayed * (n_stayed + 1) / 2 AS u_statistic,
           (abs(u_statistic - n_stayed * n_churned / 2) - 0.5)
           / nullif(sqrt(n_stayed * n_churned * var_samp(mid_rank) / count(*)), 0) AS z_score
    FROM (SELECT DISTINCT column_name FROM {{key_numbers}}) LEFT JOIN ranked USING (column_name)
    GROUP BY column_name),
tested AS (SELECT *, 1 AS dof, if(z_score < 0, 0, z_score * z_score) AS statistic FROM sums)
SELECT * EXCLUDE (dof, statistic), coalesce(p_value < 0.05, false) AS is_significant FROM {{chi_squared_tail}}
