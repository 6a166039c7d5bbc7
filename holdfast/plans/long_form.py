"""Unpivot wide tables to long format so that a single aggregation covers any number of columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from holdfast.functions import sqltext


def numeric_columns(
    df: DataFrame, candidates: Sequence[str] | None = None
) -> list[str]:
    """Return the names of the numeric columns, optionally restricted to ``candidates``."""
    numeric_names = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    return [
        name
        for name in (df.columns if candidates is None else candidates)
        if name in numeric_names
    ]


def unpivot_features(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per non-missing value, with ``id_columns``, ``feature``, ``value`` and ``category``.

    Numbers go in ``value`` and all other types in ``category``. Nulls, NaNs and empty strings count as missing.
    """
    long_df, feature_sql = _unpivot_by_position(
        df, columns, id_columns, keep_missing=False
    )
    return long_df.select(*id_columns, F.expr(feature_sql), "value", "category")


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    *,
    keep_missing: bool = False,
) -> DataFrame:
    """Return the distinct rows of :func:`unpivot_features` with their count ``n``, in a single scan.

    Counts are partially aggregated before the shuffle. With ``keep_missing``, each feature's missing values
    are counted in a row where both ``value`` and ``category`` are null.
    """
    long_df, feature_sql = _unpivot_by_position(df, columns, id_columns, keep_missing)
    counts_df = long_df.groupBy(*id_columns, "_position", "value", "category").agg(
        F.count("*").alias("n")
    )
    return counts_df.select(*id_columns, F.expr(feature_sql), "value", "category", "n")


def fill_missing_features(
    df: DataFrame, columns: Sequence[str], **defaults: object
) -> DataFrame:
    """Ensure a per-feature result has a row for each of ``columns``, filling nulls from ``defaults``."""
    complete_df = names_table(df.sparkSession, "feature", columns).join(
        F.broadcast(df), "feature", "left"
    )
    return complete_df.fillna(defaults) if defaults else complete_df


def names_table(spark: SparkSession, column: str, names: Sequence[str]) -> DataFrame:
    """Create a single-column DataFrame with one row per name."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.expr(_names_sql(names))).alias(column)
    )


def _unpivot_by_position(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str], keep_missing: bool
) -> tuple[DataFrame, str]:
    """Return unpivoted rows keyed by column position (cheaper to hash than a name) and SQL to look up the name."""
    dtypes = dict(df.dtypes)
    numeric_names = numeric_columns(df, columns)
    categorical_names = [name for name in columns if name not in numeric_names]
    value_exprs = [f"double({sqltext.quoted(name)})" for name in numeric_names]
    category_exprs = [
        f"string({sqltext.missing_to_null_sql(name, dtypes[name])})"
        for name in categorical_names
    ]
    # Keep all expressions in the generator's argument: a column selected next to it is recomputed per exploded row.
    if categorical_names:
        row_sql = f"arrays_zip({sqltext.array_sql(['double(NULL)'] * len(categorical_names) + value_exprs)}, {sqltext.array_sql(category_exprs)})"
        value_sql, category_sql = "_cell.`0`", "_cell.`1`"
    else:
        row_sql = sqltext.array_sql(value_exprs)
        value_sql = "_cell"
        category_sql = "string(NULL)"
    quoted_ids = [sqltext.quoted(name) for name in id_columns]
    long_df = df.selectExpr(
        *quoted_ids, f"posexplode({row_sql}) AS (_position, _cell)"
    ).selectExpr(
        *quoted_ids,
        "_position",
        f"nanvl({value_sql}, double(NULL)) AS value",
        f"{category_sql} AS category",
    )
    if not keep_missing:
        long_df = long_df.filter("value IS NOT NULL OR category IS NOT NULL")
    return (
        long_df,
        f"{_names_sql(categorical_names + numeric_names)}[_position] AS feature",
    )


def _names_sql(names: Sequence[str]) -> str:
    return f"CAST({sqltext.array_sql(map(sqltext.string, names))} AS array<string>)"
