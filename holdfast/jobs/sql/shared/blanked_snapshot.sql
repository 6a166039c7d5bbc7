-- Each customer's first row with impossible values and unlisted categories blanked.
SELECT * REPLACE (
    if(age BETWEEN 18 AND 100, age, NULL) AS age,
    if(monthly_charges >= 0, monthly_charges, NULL) AS monthly_charges,
    if(avg_signal_quality BETWEEN 0 AND 5, avg_signal_quality, NULL) AS avg_signal_quality,
    if(call_drop_rate BETWEEN 0 AND 1, call_drop_rate, NULL) AS call_drop_rate,
    if(nps_score BETWEEN 0 AND 10, nps_score, NULL) AS nps_score,
    if(csat_score BETWEEN 1 AND 5, csat_score, NULL) AS csat_score,
    if(tenure_months BETWEEN 0 AND 120, tenure_months, NULL) AS tenure_months,
    if(months_to_contract_end BETWEEN 0 AND 36, months_to_contract_end, NULL) AS months_to_contract_end,
    if(months_to_loyalty_end BETWEEN 0 AND 24, months_to_loyalty_end, NULL) AS months_to_loyalty_end,
    if(plan_type IN ('pre', 'controle', 'pos', 'empresarial'), plan_type, NULL) AS plan_type,
    if(payment_method IN ('card', 'boleto', 'debito', 'pix'), payment_method, NULL) AS payment_method,
    if(internet_service IN ('dsl', 'fiber', 'none'), internet_service, NULL) AS internet_service,
    if(billing_type IN ('digital', 'paper', 'auto'), billing_type, NULL) AS billing_type,
    if(nps_category IN ('promoter', 'passive', 'detractor'), nps_category, NULL) AS nps_category)
FROM {{snapshot_values}}
QUALIFY row_no = min(row_no) OVER (PARTITION BY customer_id)
