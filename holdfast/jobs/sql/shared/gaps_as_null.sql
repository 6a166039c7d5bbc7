-- The table `source` with NaN and empty text as null.
SELECT CASE WHEN COLUMNS(*)::VARCHAR = '' OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan')
            THEN NULL ELSE COLUMNS(*) END AS "\0"
FROM source
