WITH records AS (
    SELECT if(json_type(line, '$.feedback_type') = 'VARCHAR', line ->> '$.feedback_type', 'unknown') AS feedback_type,
           json_type(line, '$.actual_churn') != 'NULL' AS has_outcome,
           if(json_type(line, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), (line ->> '$.rating')::DOUBLE, NULL) AS rating
    FROM (SELECT if(json_valid(raw_line), raw_line, NULL) AS line FROM log_lines WHERE log_kind = 'feedback')
    WHERE json_type(line) = 'OBJECT')
SELECT feedback_type, count(*) AS n_feedback, (SELECT count(*) FROM records) AS total_feedback,
       (SELECT round_even(1000 * count_if(feedback_type = 'correct') / count(*), 0) / 1000 FROM records WHERE has_outcome) AS accuracy,
       (SELECT round_even(100 * sum(rating) / count(*), 0) / 100 FROM records WHERE rating != 0) AS avg_rating
FROM records GROUP BY feedback_type
