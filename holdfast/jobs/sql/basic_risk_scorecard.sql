SELECT customer_id,
    round(list_sum([0, 1.5 * (contract = 'mensal')::INT, 1.2 * (tenure_months < 12)::INT, (usage_delta_pct < -0.15)::INT,
                    1.3 * default_flag, 0.8 * (support_calls_30d >= 3)::INT, complaints_30d, 0.6 * (tickets_open_30d >= 2)::INT,
                    0.8 * (monthly_charges > 100 AND tenure_months < 6)::INT]), 6)::DOUBLE AS risk_points,
    1 / (1 + exp(3.45 - risk_points)) AS risk_probability
FROM {{ingest_basic_extract}}
QUALIFY line_no = min(line_no) OVER (PARTITION BY customer_id)
