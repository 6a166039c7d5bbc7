-- Each prediction once, with its monitoring labels and the number of its five-minute pane.
WITH normalized AS (
    SELECT *, lower(regexp_replace(nullif(input_features.gender, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS sent_gender,
              lower(regexp_replace(nullif(input_features.plan_type, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS sent_plan
    FROM {{distinct_predictions}})
SELECT floor(epoch_us(logged_at) / 300e6)::BIGINT AS pane, model_version, prediction, probability,
       CASE WHEN sent_gender IS NULL THEN 'unknown' WHEN sent_gender IN ('male', 'female') THEN sent_gender ELSE 'other' END AS gender,
       CASE WHEN sent_plan IS NULL THEN 'unknown' WHEN sent_plan IN ('pre', 'pos', 'controle', 'empresarial') THEN sent_plan
            ELSE 'outro' END AS plan_type,
       if(probability >= 0.7, 'high', if(probability >= 0.4, 'medium', 'low')) AS risk_level
FROM normalized
