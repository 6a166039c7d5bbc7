SELECT count(*) AS repeated_ids, coalesce(sum(n), 0)::BIGINT AS rows_involved,
       count(*) FILTER (labels = 2) AS conflicting_ids, coalesce(max(n), 1) AS largest_group
FROM (SELECT count(*) AS n, count(DISTINCT churn) AS labels FROM subscribers GROUP BY customer_id HAVING n > 1)
