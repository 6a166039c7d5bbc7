SELECT customer_id,
    round(list_sum([0,
        1.8 * default_flag, 1.8 * portability_request_flag, 1.8 * nps_detractor_flag,
        1.6 * (plan_type = 'pre')::INT, 1.6 * invoice_shock_flag, 1.5 * (late_payments_6m >= 1)::INT,
        1.2 * (avg_signal_quality < 3)::INT, 1.2 * competitor_offer_contact_flag,
        (months_to_contract_end < 2)::INT, (collection_attempts_30d >= 1)::INT, (call_drop_rate > 0.05)::INT,
        complaints_30d, (price_increase_last_3m = 1)::INT,
        0.9 * (service_failures_30d >= 1)::INT, 0.9 * (days_since_last_usage > 30)::INT,
        0.8 * (plan_type = 'controle')::INT, 0.8 * (monthly_charges / (plan_price + 0.000001) > 1.5)::INT,
        0.7 * (support_calls_30d >= 3)::INT, 0.6 * (resolution_time_avg > 3)::INT,
        0.5 * (first_call_resolution_flag = 0)::INT, 0.5 * (days_since_last_interaction > 90)::INT,
        0.4 * (app_login_30d = 0)::INT, 0.24 * (5 - csat_score),
        -0.8 * last_offer_accepted, -0.8 * (has_loyalty = 1)::INT, -0.9 * (tenure_months > 24)::INT,
        -1.2 * nps_promoter_flag, -1.8 * retention_offer_accepted]), 6) AS risk_points,
    1 / (1 + exp(3.5 - risk_points)) AS risk_probability
FROM {{cleaned_snapshot}}
