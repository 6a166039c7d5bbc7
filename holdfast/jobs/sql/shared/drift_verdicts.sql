SELECT grp, sizes.n_rows, count(feature)::INT AS features_checked, count(*) FILTER (alert)::INT AS drift_alerts,
       drift_alerts / greatest(features_checked, 1) AS drift_ratio,
       coalesce(list(feature ORDER BY feature) FILTER (drift_detected), []) AS features_with_drift,
       CASE WHEN features_checked = 0 THEN 'insufficient_data' WHEN drift_ratio < 0.1 THEN 'monitor'
            WHEN drift_ratio < 0.3 THEN 'investigate' ELSE 'retrain' END AS recommendation
FROM (SELECT grp, count(*) AS n_rows FROM production GROUP BY ALL) sizes LEFT JOIN {{drift_tests}} USING (grp)
GROUP BY grp, sizes.n_rows
