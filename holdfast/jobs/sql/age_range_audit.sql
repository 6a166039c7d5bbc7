SELECT count(*) FILTER (age < 0) AS n_negative,
       count(*) FILTER (age BETWEEN 0 AND 17) AS n_minor,
       count(*) FILTER (age BETWEEN 18 AND 100) AS n_valid,
       count(*) FILTER (age > 100) AS n_over_100,
       count(*) - count(age) AS n_missing,
       100 * n_valid / nullif(count(*), 0) AS valid_pct
FROM subscribers
