WITH baseline AS (SELECT *, (nps_category = 'detractor')::INT AS nps_category_detractor FROM {{cleaned_snapshot}}),
production AS (SELECT cycle_month AS grp, *, (nps_category = 'detractor')::INT AS nps_category_detractor FROM {{cleaned_base}}),
flags AS (
    SELECT grp, feature, value, count(*) / sum(count(*)) OVER (PARTITION BY grp, feature) AS share
    FROM (UNPIVOT (FROM baseline UNION ALL BY NAME FROM production)
          ON nps_detractor_flag, nps_promoter_flag, invoice_shock_flag, price_increase_last_3m, nps_category_detractor
          INTO NAME feature VALUE value)
    GROUP BY grp, feature, value),
bins AS (
    SELECT months.grp, months.feature, value, greatest(max(share) FILTER (flags.grp IS NULL), 1e-10) AS r,
           greatest(max(share) FILTER (flags.grp = months.grp), 1e-10) AS q
    FROM (SELECT DISTINCT grp, feature FROM flags
          WHERE grp IS NOT NULL AND feature IN (SELECT feature FROM flags WHERE grp IS NULL)) months
    JOIN flags USING (feature) GROUP BY ALL),
measured AS (
    SELECT grp, feature, sum((q - r) * ln(q / r)) AS psi FROM bins GROUP BY ALL
    UNION ALL
    SELECT grp, feature, psi FROM {{drift_tests}}
    WHERE feature IN ('late_payments_6m', 'plan_price', 'nps_score', 'monthly_charges', 'months_to_contract_end'))
SELECT grp AS cycle_month, feature, psi,
       if(feature IN ('invoice_shock_flag', 'price_increase_last_3m', 'months_to_contract_end'),
          if(psi >= 0.30, 'critical', if(psi >= 0.20, 'warning', 'ok')),
          if(psi >= 0.25, 'critical', if(psi >= 0.15, 'warning', 'ok'))) AS alert_level,
       bool_or(psi >= 0.25) OVER (PARTITION BY grp) AS retrain_trigger
FROM measured
