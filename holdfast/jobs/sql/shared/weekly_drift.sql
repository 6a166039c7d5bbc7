WITH baseline AS (FROM subscribers), production AS (SELECT week_start AS grp, input_features.* FROM {{distinct_predictions}})
SELECT grp AS week_start, * FROM {{drift_tests}}
