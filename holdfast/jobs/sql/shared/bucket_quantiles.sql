-- For each `grp` and `pct` of the table `buckets`, whose rows count `n` values from `low` to `high`.
SELECT grp, pct, coalesce(low + (high - low) * (pct * total / 100 - (through - n)) / n, low) AS value
FROM (SELECT *, sum(n) OVER (PARTITION BY grp, pct ORDER BY low) AS through, sum(n) OVER (PARTITION BY grp, pct) AS total FROM buckets)
WHERE 100 * through >= pct * total AND 100 * (through - n) < pct * total
