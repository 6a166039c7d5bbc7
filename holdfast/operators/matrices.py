"""Build and validate unscaled training matrices.

A matrix has one dense column per numeric feature. One-hot columns are stored sparsely: ``hot_inputs`` lists
the active indices, and a column metadata table maps each index to its feature and category.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import sqltext
from holdfast.operators.preprocessing import encode, fit_inputs
from holdfast.plans.long_form import unpivot_features
from holdfast.schema import ID, LABEL, LEAKAGE_COLUMNS, SPLIT

# Placeholder category for a categorical feature that is entirely missing in the training data.
UNKNOWN_CATEGORY = "desconhecido"


def fit_matrix_columns(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit the column metadata for imputation and one-hot encoding, leaving numeric features unscaled."""
    text_cols = [
        name for name, dtype in train.select(*features).dtypes if dtype == "string"
    ]
    counts = train.selectExpr(
        "count(*)",
        *(
            f"count({sqltext.missing_to_null_sql(name, 'string')})"
            for name in text_cols
        ),
    ).first()
    defaults = {
        name: F.lit(UNKNOWN_CATEGORY)
        for name, count in zip(text_cols, counts[1:], strict=True)
        if not count
    }
    is_numeric = F.col("category").isNull()
    identity_scaling = {
        "center": F.when(is_numeric, 0.0),
        "spread": F.when(is_numeric, 1.0),
    }
    return fit_inputs(train.withColumns(defaults), features).withColumns(
        identity_scaling
    )


def to_matrix(splits: DataFrame, column_metadata: DataFrame) -> DataFrame:
    """Return each row's ID, split and label, followed by its encoded features."""
    return encode(splits, column_metadata, [ID, SPLIT, LABEL])


def stage_summary(raw: DataFrame, matrix: DataFrame) -> DataFrame:
    """Return one row with the row count and churn percentage of the raw data, processed data and each split."""
    stages = {
        "raw": "stage = 'raw'",
        "treated": "stage != 'raw'",
        "train": "stage = 'train'",
        "test": "stage = 'test'",
    }
    combined = raw.selectExpr("'raw' AS stage", LABEL).unionByName(
        matrix.selectExpr(f"{SPLIT} AS stage", LABEL)
    )
    return combined.selectExpr(
        *(
            f"count_if({predicate}) AS {name}_rows"
            for name, predicate in stages.items()
        ),
        *(
            f"100 * avg(if({predicate}, {LABEL}, NULL)) AS {name}_churn_pct"
            for name, predicate in stages.items()
        ),
    )


def validate_matrix(matrix: DataFrame, n_indicators: int) -> DataFrame:
    """Count the duplicate IDs, missing values, leakage columns and constant columns in a matrix.

    Returns one row, in which ``all_ok`` is true if all four counts are zero.
    """
    numeric_cols = [
        name for name in matrix.columns if name not in (ID, SPLIT, LABEL, "hot_inputs")
    ]
    train_value = f"if({SPLIT} = 'train', value, NULL)"
    train = matrix.filter(F.col(SPLIT) == "train")
    numeric_stats = (
        unpivot_features(matrix, numeric_cols, [SPLIT])
        .groupBy("feature")
        .agg(
            F.expr("count(*) AS filled"),
            F.expr(f"min({train_value}) = max({train_value}) AS is_constant"),
        )
        .selectExpr(
            "(zeroifnull(sum(filled)) AS filled, count_if(is_constant) AS constant)"
        )
    )
    indicator_counts = (
        train.select(F.explode("hot_inputs").alias("input_index"))
        .groupBy("input_index")
        .count()
    )
    non_constant_count = indicator_counts.filter(
        F.col("count") < train.agg(F.count("*")).scalar()
    ).agg(F.count("*"))
    return (
        matrix.selectExpr("count(*) AS n_rows", f"count(DISTINCT {ID}) AS n_ids")
        .withColumns(
            {
                "numbers": numeric_stats.scalar(),
                "varying_indicators": non_constant_count.scalar(),
            }
        )
        .selectExpr(
            "n_rows - n_ids AS duplicate_ids",
            f"n_rows * {len(numeric_cols)} - numbers.filled AS missing_cells",
            f"{sum(name in LEAKAGE_COLUMNS for name in numeric_cols)} AS leakage_columns",
            f"int(numbers.constant + {n_indicators:d} - varying_indicators) AS constant_columns",
            f"{len(numeric_cols) + n_indicators:d} AS encoded_width",
        )
        .withColumn(
            "all_ok",
            F.expr(
                "duplicate_ids + missing_cells + leakage_columns + constant_columns = 0"
            ),
        )
    )
