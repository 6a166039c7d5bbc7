WITH cells AS (
    FROM (UNPIVOT (SELECT churn, gender, plan_type, region FROM subscribers) ON gender, plan_type, region
          INTO NAME feature VALUE category)
    WHERE category != ''),
crossed AS (
    SELECT feature, category, churn, coalesce(observed, 0) AS observed, in_category * in_class / in_all AS expected, dof
    FROM (SELECT feature, category, count(*) AS in_category FROM cells GROUP BY ALL)
    JOIN (SELECT feature, churn, count(*) AS in_class FROM cells GROUP BY ALL) USING (feature)
    JOIN (SELECT feature, count(*) AS in_all, (count(DISTINCT category) - 1) * (count(DISTINCT churn) - 1) AS dof
          FROM cells GROUP BY ALL) USING (feature)
    LEFT JOIN (SELECT feature, category, churn, count(*) AS observed FROM cells GROUP BY ALL) USING (feature, category, churn)),
tested AS (
    SELECT feature, coalesce(sum(observed), 0)::BIGINT AS n_rows, coalesce(max(dof), 0)::INT AS dof,
           coalesce(sum(pow(greatest(abs(observed - expected) - if(dof = 1, 0.5, 0), 0), 2) / expected), 0) AS statistic
    FROM unnest(['gender', 'plan_type', 'region']) features(feature) LEFT JOIN crossed USING (feature)
    GROUP BY feature)
SELECT *, p_value < 0.05 AS is_significant FROM {{chi_squared_tail}}
