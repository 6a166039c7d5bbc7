-- The input vectors of the cleaned monthly customers for the batch model, one row per input.
WITH inputs AS (
    SELECT intercept, unnest(range(len(inputs)))::INT AS input_index, unnest(weights) AS weight, unnest(inputs, recursive := true)
    FROM served_models WHERE model_version = 'linear_v1'),
cells AS (
    FROM (SELECT cycle_month, COLUMNS(* EXCLUDE (cycle_month))::VARCHAR FROM {{cleaned_base}})
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (cycle_month, customer_id)))))
SELECT cycle_month, customer_id, input_index, feature, category, intercept, weight,
       if(category IS NULL, (coalesce(try_cast(value AS DOUBLE), fill_number) - center) / spread,
          (coalesce(value, fill_text) = category)::INT) AS x
FROM cells JOIN inputs USING (feature)
