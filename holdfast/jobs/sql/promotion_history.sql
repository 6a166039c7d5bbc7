WITH candidates AS (
    SELECT run_id, start_time, net_value, coalesce(greatest(dp_diff_gender, eo_diff_gender) <= 0.1, true) AS is_fair,
           row_number() OVER (ORDER BY start_time NULLS FIRST, run_id) AS place
    FROM {{flat_runs}} WHERE experiment_id != '0' AND net_value > 0),
decided AS (
    SELECT *, is_fair AND net_value > ALL (SELECT net_value FROM candidates past WHERE past.is_fair AND past.place < run.place) AS promoted
    FROM candidates run)
SELECT run.run_id, run.start_time, run.net_value, run.is_fair, champion.run_id AS champion_run_id,
       champion.net_value AS champion_net_value, run.promoted
FROM decided run ASOF LEFT JOIN (FROM decided WHERE promoted) champion ON run.place > champion.place
