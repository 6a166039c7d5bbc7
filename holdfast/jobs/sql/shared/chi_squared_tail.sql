-- The table `tested` with the upper tail at its `statistic` for its `dof`. An odd `dof` adds the
-- complementary error function, here as the midpoint sum of Craig's integral.
SELECT * EXCLUDE (tail), CASE WHEN dof = 0 OR statistic < 1e-20 THEN 1 WHEN tail < 1e-300 THEN 0 ELSE tail END AS p_value
FROM (
    SELECT *,
        coalesce(list_sum([exp((dof / 2 - k) * ln(greatest(statistic, 1e-20) / 2) - statistic / 2 - lgamma(dof / 2 - k + 1))
                           FOR k IN range(1, dof // 2 + 1)]), 0)
        + dof % 2 * list_avg([exp(-statistic / 2 / pow(sin((k + 0.5) * pi() / 20000), 2)) FOR k IN range(10000)]) AS tail
    FROM tested)
