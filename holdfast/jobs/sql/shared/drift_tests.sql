-- All tests of the table `production`, for each value of its column `grp`, against the table `baseline`.
WITH kinds AS {{feature_list}},
base AS (
    SELECT feature, is_numeric, text, try_cast(text AS DOUBLE) AS number
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM baseline) ON COLUMNS(*) INTO NAME feature VALUE text) JOIN kinds USING (feature)
    WHERE if(is_numeric, NOT isnan(number), text != '')),
seen AS (
    SELECT grp, feature, is_numeric, text, try_cast(text AS DOUBLE) AS number
    FROM (UNPIVOT (SELECT grp, COLUMNS(* EXCLUDE (grp))::VARCHAR FROM production) ON COLUMNS(* EXCLUDE (grp))
          INTO NAME feature VALUE text) JOIN kinds USING (feature)
    WHERE if(is_numeric, NOT isnan(number), text != '')),
pairs AS (
    FROM (SELECT grp, feature, count(*) AS n_production FROM seen GROUP BY ALL)
    JOIN (SELECT feature, count(*) AS n_baseline FROM base GROUP BY ALL) USING (feature)
    JOIN (SELECT grp, count(*) AS n_rows FROM production GROUP BY ALL) USING (grp)),
pooled AS (
    SELECT *, 1 AS in_base FROM pairs JOIN base USING (feature)
    UNION ALL BY NAME SELECT *, 0 AS in_base FROM pairs JOIN seen USING (grp, feature)),
distances AS (
    SELECT grp, feature, max(gap) AS statistic, statistic * max(sqrt(n_baseline * n_production / (n_baseline + n_production))) AS scaled
    FROM (SELECT *, abs(sum(in_base) OVER upward / n_baseline - sum(1 - in_base) OVER upward / n_production) AS gap
          FROM pooled WHERE is_numeric WINDOW upward AS (PARTITION BY grp, feature ORDER BY number))
    GROUP BY grp, feature),
edges AS (
    SELECT feature, list_sort(list_distinct([
        sorted[k * last // 10 + 1] + (sorted[(k * last + 9) // 10 + 1] - sorted[k * last // 10 + 1]) * (k * last % 10 / 10)
        FOR k IN range(11)])) AS edges
    FROM (SELECT feature, list(number ORDER BY number) AS sorted, count(*) - 1 AS last FROM base WHERE is_numeric GROUP BY feature)),
bins AS (
    SELECT grp, feature, len(edges) - 1 AS n_bins,
           if(n_bins > 0 AND number BETWEEN edges[1] AND edges[-1], len([e FOR e IN edges[:-2] IF e <= number]), NULL) AS bin,
           greatest(sum(in_base) / max(n_baseline), 1e-10) AS r, greatest(sum(1 - in_base) / max(n_production), 1e-10) AS q
    FROM pooled JOIN edges USING (feature) GROUP BY ALL),
indexes AS (SELECT grp, feature, n_bins::INT AS n_bins, sum(if(bin IS NULL, 0, (q - r) * ln(q / r))) AS psi FROM bins GROUP BY ALL),
tested AS (
    SELECT grp, feature, count(*)::INT AS n_categories, count(*) - 1 AS dof, sum(n_rows * (q - r) * (q - r) / r) AS statistic
    FROM (SELECT grp, feature, n_rows, text, greatest(sum(in_base) / max(n_baseline), 1e-10) AS r,
                 sum(1 - in_base) / max(n_production) AS q
          FROM pooled WHERE NOT is_numeric GROUP BY ALL)
    GROUP BY ALL),
results AS (
    SELECT *, 'numeric' AS feature_type,
           if(scaled < 0.05, 1, 2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * scaled * scaled) FOR k IN range(1, 200)])) AS p_value
    FROM distances JOIN indexes USING (grp, feature)
    UNION ALL BY NAME SELECT *, 'categorical' AS feature_type FROM {{chi_squared_tail}})
SELECT * REPLACE (if(p_value < 1e-300, 0, p_value) AS p_value),
       p_value < 0.05 AS drift_detected, p_value < 0.05 OR coalesce(psi > 0.2, false) AS alert
FROM results JOIN pairs USING (grp, feature)
