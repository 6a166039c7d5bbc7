WITH source AS (
    SELECT week_start, model_version, input_features.*, NULL::VARCHAR AS payment_method, NULL::DOUBLE AS csat_score
    FROM {{distinct_predictions}}),
uncleaned AS {{gaps_as_null}}
SELECT * EXCLUDE (payment_method, csat_score) REPLACE (coalesce(model_version, '') AS model_version) FROM {{value_rules}}
