WITH baseline AS {{cleaned_snapshot}}, production AS (SELECT week_start AS grp, * FROM {{cleaned_inputs}})
SELECT grp AS week_start, * EXCLUDE (grp) FROM {{drift_verdicts}}
