-- Each row of the table `people` once per sensitive attribute.
SELECT * REPLACE (coalesce(nullif(group_value, ''), 'unknown') AS group_value)
FROM (
    SELECT *, unnest(['gender', 'age_group', 'region', 'plan_type']) AS attribute,
           unnest([gender, age_group, regexp_replace(region, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), plan_type]) AS group_value
    FROM people)
