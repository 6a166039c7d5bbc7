"""Standard data cleaning rules, shared by training, scoring and drift checks.

Every rule skips columns that are missing from its input, so the same steps clean a full snapshot, a monthly table
or the few attributes of a logged request.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions import sqltext
from holdfast.functions.labels import UNKNOWN, age_group
from holdfast.functions.numbers import clamp
from holdfast.functions.text import normalized, strict_date
from holdfast.plans.ordered import first_per_key
from holdfast.schema import (
    ACTIVITY_ATTRIBUTES,
    DATE_COLUMNS,
    ID,
    LEAKAGE_COLUMNS,
    ROW_ORDER,
)

# Inclusive (min, max) bounds for valid values; None means unbounded.
PLAUSIBLE_RANGES = {
    "age": (18, 100),
    "monthly_charges": (0, None),
    "avg_signal_quality": (0, 5),
    "call_drop_rate": (0, 1),
    "nps_score": (0, 10),
    "csat_score": (1, 5),
}
PAYMENT_METHODS = ("boleto", "debito", "card", "pix")
# Placeholders that upstream systems use for missing values.
GENDER_PLACEHOLDERS = ("", "nan")
PLAN_PLACEHOLDERS = ("", "nan", "desconhecido", "??")


def drop_exact_duplicates(df: DataFrame, order: str = ROW_ORDER) -> DataFrame:
    """Deduplicate on all columns except ``order``, keeping the first row. Nulls compare as equal."""
    dedup_cols = [name for name in df.columns if name != order]
    return df.groupBy(*dedup_cols).agg(F.min(order).alias(order)).select(*df.columns)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str] = (ID,), order: str = ROW_ORDER
) -> DataFrame:
    """Keep the first row per key, which also removes exact duplicates."""
    return first_per_key(df, keys, [order])


def missing_to_null(df: DataFrame) -> DataFrame:
    """Parse dates and convert NaN, empty strings and invalid dates to null. The customer ID is left unchanged."""
    dtypes = dict(df.dtypes)
    target_cols = [
        name
        for name, dtype in dtypes.items()
        if dtype in ("string", "double", "float") and name != ID
    ]
    cleaned_df = df.withColumns(
        {
            name: F.expr(sqltext.missing_to_null_sql(name, dtypes[name]))
            for name in target_cols
        }
    )
    return _apply_column_rules(
        cleaned_df,
        {name: strict_date for name in DATE_COLUMNS if dtypes.get(name) == "string"},
    )


def standardize_categories(df: DataFrame) -> DataFrame:
    """Normalise gender, plan and payment method, mapping placeholders and invalid payment methods to ``unknown``."""

    def make_category_rule(
        is_valid: Callable[[Column], Column],
    ) -> Callable[[Column], Column]:
        return lambda col: F.when(is_valid(col), col).otherwise(UNKNOWN)

    rules = {
        "gender": make_category_rule(lambda col: ~col.isin(*GENDER_PLACEHOLDERS)),
        "plan_type": make_category_rule(lambda col: ~col.isin(*PLAN_PLACEHOLDERS)),
        "payment_method": make_category_rule(lambda col: col.isin(*PAYMENT_METHODS)),
    }
    return _apply_column_rules(
        _apply_column_rules(df, dict.fromkeys(rules, normalized)), rules
    )


def add_age_group(df: DataFrame) -> DataFrame:
    """Add an ``age_group`` column if ``age`` is present."""
    return (
        df.withColumn("age_group", age_group(F.col("age")))
        if "age" in df.columns
        else df
    )


def clamp_ranges(
    df: DataFrame, ranges: Mapping[str, tuple] = PLAUSIBLE_RANGES
) -> DataFrame:
    """Clamp each column to its valid range."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {
            name: clamp(F.col(name), *bounds)
            for name, bounds in ranges.items()
            if name in existing_cols
        }
    )


def clean_values(df: DataFrame) -> DataFrame:
    """Apply all value cleaning rules. Ages are bucketed before clamping, so an invalid age has no age group."""
    return clamp_ranges(add_age_group(standardize_categories(missing_to_null(df))))


def clean_customers(df: DataFrame, keys: Sequence[str] = (ID,)) -> DataFrame:
    """Deduplicate by key and clean the values, using a single shuffle."""
    return clean_values(deduplicate_by_key(df, keys))


def drop_leakage(df: DataFrame) -> DataFrame:
    """Drop the target leakage columns and the export's row order column."""
    return df.drop(ROW_ORDER, *LEAKAGE_COLUMNS)


def pack_activity(df: DataFrame) -> DataFrame:
    """Replace the usage and engagement columns with a single ``activity`` array column."""
    activity_sql = sqltext.array_sql(f"double({name})" for name in ACTIVITY_ATTRIBUTES)
    return df.selectExpr(
        *(
            (
                f"{activity_sql} AS activity"
                if name == ACTIVITY_ATTRIBUTES[0]
                else sqltext.quoted(name)
            )
            for name in df.columns
            if name not in ACTIVITY_ATTRIBUTES[1:]
        )
    )


def _apply_column_rules(
    df: DataFrame, rules: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    existing_cols = set(df.columns)
    return df.withColumns(
        {
            name: rule(F.col(name))
            for name, rule in rules.items()
            if name in existing_cols
        }
    )
