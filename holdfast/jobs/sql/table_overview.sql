SELECT (SELECT count(*) FROM subscribers) AS n_rows,
       count(*)::INT AS n_columns,
       count_if(kind = 'numeric')::INT AS numeric_columns,
       count_if(kind != 'numeric')::INT AS other_columns,
       (SELECT count(*) - count(DISTINCT customer_id) FROM subscribers) AS surplus_ids,
       (SELECT count(*) FROM subscribers) - (SELECT count(*) FROM {{distinct_subscribers}}) AS surplus_rows,
       (SELECT count(*) = count(DISTINCT customer_id) FROM subscribers) AS id_is_unique,
       (SELECT list_sort(list(DISTINCT churn)) = [0, 1] FROM subscribers) AS target_is_binary,
       count_if(n_distinct + (n_missing > 0)::INT <= 1)::INT AS constant_columns,
       count_if(n_missing > 0)::INT AS columns_with_missing,
       sum(n_missing)::BIGINT AS missing_cells,
       count_if(distinct_ratio > 0.3)::INT AS high_cardinality_columns
FROM {{column_profile}}
