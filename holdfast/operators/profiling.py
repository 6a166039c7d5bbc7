"""Data quality profiling for raw customer tables: size, missing values, duplicates and training readiness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions import sqltext
from holdfast.functions.numbers import percent
from holdfast.operators.cleaning import PLAUSIBLE_RANGES, missing_to_null
from holdfast.plans.long_form import (
    fill_missing_features,
    numeric_columns,
    value_counts,
)
from holdfast.plans.ordered import top_per_key
from holdfast.schema import (
    POST_OUTCOME_COLUMNS,
    BLOCKS,
    DATE_COLUMNS,
    ID,
    LABEL,
    ROW_ORDER,
)

# Ratio of distinct values to rows above which a column is likely to be an identifier.
HIGH_CARDINALITY = 0.3

# Columns that cause target leakage unless their observation window ends before prediction time.
TIME_SENSITIVE = (
    "usage_delta_pct",
    "days_past_due",
    "support_calls_30d",
    "support_calls_90d",
    "complaints_30d",
    "tickets_open_30d",
    "days_since_last_usage",
    "days_since_last_interaction",
)

# A HyperLogLog sketch with 2**14 registers estimates distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's type, missing count and exact distinct count, ranked by missing count descending."""
    name = F.col("column_name")
    kind = (
        F.when(name.isin(*DATE_COLUMNS), "date")
        .when(name.isin(numeric_columns(df)), "numeric")
        .otherwise("text")
    )
    ranked = top_per_key(
        _compute_column_stats(df),
        [],
        [F.desc("n_missing"), name],
        len(df.columns),
        "rank",
    )
    return ranked.select(
        name,
        kind.alias("kind"),
        "n_missing",
        "missing_pct",
        "n_distinct",
        "distinct_ratio",
        F.when(F.col("n_missing") > 0, F.col("rank")).alias("missing_rank"),
    )


def profile_blocks(df: DataFrame) -> DataFrame:
    """Count columns and missing values per business block, to trace missing data to its source system."""
    block_entries = ", ".join(
        f"'{name}', '{block}'" for block, names in BLOCKS.items() for name in names
    )
    data = missing_to_null(df.drop(ROW_ORDER))
    null_counts = ", ".join(
        f"{sqltext.string(name)}, count_if({sqltext.quoted(name)} IS NULL)"
        for name in data.columns
    )
    return (
        data.selectExpr("count(*) AS n_rows", f"map({null_counts}) AS gaps")
        .selectExpr("n_rows", "explode(gaps) AS (column_name, n_missing)")
        .withColumn(
            "block",
            F.expr(
                f"coalesce(try_element_at(map({block_entries}), column_name), 'other')"
            ),
        )
        .groupBy("block")
        .agg(
            F.count("*").cast("int").alias("n_columns"),
            F.count_if(F.col("n_missing") > 0)
            .cast("int")
            .alias("columns_with_missing"),
            F.sum("n_missing").alias("missing_cells"),
            percent(F.sum("n_missing"), F.sum("n_rows")).alias("missing_pct"),
        )
    )


def assess_training_readiness(df: DataFrame) -> DataFrame:
    """Recommend whether to use each column for training, and include the supporting flags."""
    name = F.col("column_name")
    has_leakage = name.isin(*POST_OUTCOME_COLUMNS)
    is_time_sensitive = name.isin(*TIME_SENSITIVE)
    advice = (
        F.when(name == ID, "remove")
        .when(has_leakage, "exclude")
        .when(is_time_sensitive, "govern_window")
        .otherwise("ok")
    )
    return _compute_column_stats(df).select(
        name,
        F.when(name == ID, "id")
        .when(name == LABEL, "target")
        .otherwise("feature")
        .alias("column_role"),
        "missing_pct",
        "distinct_ratio",
        "is_constant",
        "high_cardinality",
        has_leakage.alias("potential_leakage"),
        is_time_sensitive.alias("time_sensitive"),
        advice.alias("advice"),
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows`` and the counts of duplicate rows (``surplus_rows``) and IDs (``surplus_ids``).

    First occurrences are not counted as duplicates. Each customer's rows are compared using two 64-bit hashes,
    so only IDs and hashes are shuffled.
    """
    data = missing_to_null(df.drop(ROW_ORDER))
    return (
        data.select(
            ID,
            _row_hash(data.columns).alias("forward"),
            _row_hash(data.columns[::-1]).alias("backward"),
        )
        .groupBy(ID, "forward", "backward")
        .agg(F.count("*").alias("_copies"))
        .groupBy(ID)
        .agg(F.sum("_copies").alias("n"), F.count("*").alias("n_distinct"))
        .selectExpr(
            "zeroifnull(sum(n)) AS n_rows",
            "zeroifnull(sum(n - n_distinct)) AS surplus_rows",
            "zeroifnull(sum(n - 1)) AS surplus_ids",
        )
    )


def summarize_table(df: DataFrame) -> DataFrame:
    """Summarize the table's size, column types and main data quality flags in one row."""
    data = df.drop(ROW_ORDER)
    n_columns = len(data.columns)
    n_numeric = len(numeric_columns(data))
    flags = _compute_column_stats(df).selectExpr(
        f"count_if(column_name = '{LABEL}' AND is_binary) > 0 AS target_is_binary",
        "int(count_if(is_constant)) AS constant_columns",
        "int(count_if(n_missing > 0)) AS columns_with_missing",
        "sum(n_missing) AS missing_cells",
        "int(count_if(high_cardinality)) AS high_cardinality_columns",
    )
    return flags.withColumn(
        "repeats", count_duplicates(df).select(F.struct("*")).scalar()
    ).selectExpr(
        "repeats.n_rows",
        f"{n_columns} AS n_columns",
        f"{n_numeric} AS numeric_columns",
        f"{n_columns - n_numeric} AS other_columns",
        "repeats.surplus_ids",
        "repeats.surplus_rows",
        "repeats.surplus_ids = 0 AS id_is_unique",
        *flags.columns,
    )


def summarize_duplicate_keys(df: DataFrame) -> DataFrame:
    """Summarize duplicate IDs in one row, including how many have conflicting labels."""
    per_id = df.groupBy(ID).agg(
        F.count("*").alias("n"), (F.min(LABEL) != F.max(LABEL)).alias("conflicts")
    )
    return per_id.filter("n > 1").selectExpr(
        "count(*) AS repeated_ids",
        "zeroifnull(sum(n)) AS rows_involved",
        "count_if(conflicts) AS conflicting_ids",
        "coalesce(max(n), 1) AS largest_group",
    )


def count_age_ranges(df: DataFrame) -> DataFrame:
    """Return one row with counts of negative, underage, valid, above-maximum and missing ages."""
    min_age, max_age = PLAUSIBLE_RANGES["age"]
    age = F.col("age")
    n_valid = F.count_if(age.between(min_age, max_age))
    return df.agg(
        F.count_if(age < 0).alias("n_negative"),
        F.count_if((age >= 0) & (age < min_age)).alias("n_minor"),
        n_valid.alias("n_valid"),
        F.count_if(age > max_age).alias("n_over_100"),
        F.count_if(age.isNull()).alias("n_missing"),
        percent(n_valid, F.count("*")).alias("valid_pct"),
    )


def approx_profile(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact non-missing counts, and approximate distinct counts and quartiles, for each column.

    Only fixed-size sketches are shuffled.
    """
    dtypes = dict(df.dtypes)
    numeric_cols = numeric_columns(df, columns)

    def build_profile_sql(name: str) -> str:
        value = sqltext.missing_to_null_sql(name, dtypes[name])
        hashed = f"if({value} IS NULL, NULL, xxhash64({value}))"
        quartiles = (
            f"percentile_approx(double({value}), array(0.25, 0.5, 0.75), 1000)"
            if name in numeric_cols
            else "NULL"
        )
        return f"""struct({sqltext.string(name)} AS column_name, count({value}) AS n_values,
            hll_sketch_estimate(hll_sketch_agg({hashed}, {SKETCH_BITS})) AS approx_distinct,
            CAST({quartiles} AS array<double>) AS quartiles)"""

    return (
        df.groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(sqltext.array_sql(map(build_profile_sql, columns))).alias(
                "profiles"
            ),
        )
        .selectExpr(*by, "n_rows", "inline(profiles)")
        .selectExpr(
            *by,
            "column_name",
            "n_values",
            "n_rows - n_values AS n_missing",
            "least(approx_distinct, n_values) AS approx_distinct",
            "quartiles[0] AS q1",
            "quartiles[1] AS median_value",
            "quartiles[2] AS q3",
        )
    )


def fingerprint(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` and a 12-digit hex ``fingerprint`` of the data, independent of row order and numbering.

    Row hashes are summed exactly, so duplicate rows do not cancel out.
    """
    data = df.drop(ROW_ORDER)
    hash_sum = F.sum(_row_hash(sorted(data.columns)).cast("decimal(38, 0)"))
    digest = F.sha2(
        F.concat_ws(":", F.lit(",".join(sorted(data.columns))), F.count("*"), hash_sum),
        256,
    )
    return data.groupBy(*by).agg(
        F.count("*").alias("n_rows"), F.substring(digest, 1, 12).alias("fingerprint")
    )


def _row_hash(columns: Sequence[str]) -> Column:
    """Hash the columns together with a null flag for each.

    ``xxhash64`` skips nulls, so without the flags, moving a value to an adjacent null column would not change
    the hash.
    """
    hash_args = (f"{name}, {name} IS NULL" for name in map(sqltext.quoted, columns))
    return F.expr(f"xxhash64({', '.join(hash_args)})")


def _compute_column_stats(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column, excluding the row order column."""
    data = missing_to_null(df.drop(ROW_ORDER))
    is_missing = "value IS NULL AND category IS NULL"
    counts = (
        value_counts(data, data.columns, keep_missing=True)
        .groupBy("feature")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr(f"sum(if({is_missing}, n, 0)) AS n_missing"),
            F.expr(f"count_if(NOT ({is_missing})) AS n_distinct"),
            F.expr("count(*) = 1 AS is_constant"),
            F.expr("count(*) = 2 AND count_if(value IN (0, 1)) = 2 AS is_binary"),
        )
    )
    stats = fill_missing_features(
        counts, data.columns, n_rows=0, n_missing=0, n_distinct=0, is_constant=True
    )
    distinct_ratio = F.try_divide("n_distinct", "n_rows")
    return stats.withColumnRenamed("feature", "column_name").withColumns(
        {
            "missing_pct": percent("n_missing", "n_rows"),
            "distinct_ratio": distinct_ratio,
            "high_cardinality": F.coalesce(
                distinct_ratio > HIGH_CARDINALITY, F.lit(False)
            ),
        }
    )
