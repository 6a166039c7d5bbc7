-- Every snapshot row with gaps as null and typed dates.
WITH source AS (FROM subscribers)
SELECT * REPLACE (
    try_cast(regexp_extract(contract_renewal_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS contract_renewal_date,
    try_cast(regexp_extract(loyalty_end_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS loyalty_end_date)
FROM {{gaps_as_null}}
