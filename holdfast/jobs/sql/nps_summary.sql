WITH classes AS (
    SELECT churn, CASE WHEN nps_score IS NULL OR isnan(nps_score) THEN 'no_score' WHEN nps_score >= 9 THEN 'promoter'
                       WHEN nps_score >= 7 THEN 'passive' ELSE 'detractor' END AS nps_segment
    FROM subscribers)
SELECT nps_segment, count(*) AS n_rows, avg(churn) AS churn_rate,
       (SELECT 100 * avg((nps_segment = 'promoter')::INT - (nps_segment = 'detractor')::INT)
        FROM classes WHERE nps_segment != 'no_score') AS nps
FROM classes GROUP BY nps_segment
