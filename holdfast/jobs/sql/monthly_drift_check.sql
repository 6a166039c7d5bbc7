WITH baseline AS {{cleaned_snapshot}}, production AS (SELECT cycle_month AS grp, * FROM {{cleaned_base}})
SELECT grp AS cycle_month, * EXCLUDE (grp) FROM {{drift_verdicts}}
