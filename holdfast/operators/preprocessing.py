"""Fit imputation, scaling and one-hot encoding on training data, and apply them to customers.

Spark ML's imputer uses an approximate median and its scaler uses the sample standard deviation, each in a
separate pass. This module counts the values of all features in one scan and derives exact statistics from
those counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import sqltext
from holdfast.models.encoding import INLINE_INPUTS, INPUT_FIELDS, Encoding
from holdfast.plans.bounded import TooManyRowsError, collect_bounded
from holdfast.plans.long_form import names_table, numeric_columns, value_counts
from holdfast.plans.lookup import salted_lookup
from holdfast.plans.ordered import first_per_key, with_row_number, range_partition
from holdfast.plans.quantiles import summarize
from holdfast.schema import FEATURES

_SUBSET = "subset"


def fit_inputs(train: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return one row of fitted parameters per model input, indexed by ``input_index``, at any cardinality.

    Numeric features are imputed with the median, then standardized with the mean and population standard
    deviation of the imputed column. Categorical features are imputed with the mode and get one input per
    category, in code point order.
    """
    counts = value_counts(train, features, keep_missing=True).withColumn(
        _SUBSET, F.lit(0)
    )
    inputs = _build_inputs(
        counts, features, numeric_columns(train, features), subsets=1
    )
    return with_row_number(inputs, [], ["position", "category"], "number").selectExpr(
        "int(number - 1) AS input_index", *INPUT_FIELDS
    )


def fit_encoding(train: DataFrame, features: Sequence[str] = FEATURES) -> Encoding:
    """Fit the same inputs as :func:`fit_inputs` and collect them as an ``Encoding``, one entry per model weight."""
    counts = value_counts(train, features, keep_missing=True).withColumn(
        _SUBSET, F.lit(0)
    )
    return _build_encodings(
        counts, features, numeric_columns(train, features), subsets=1
    )[0]


def fit_fold_encodings(
    train: DataFrame, fold: str, n_folds: int, features: Sequence[str] = FEATURES
) -> list[Encoding]:
    """Fit one encoding per fold with that fold held out, followed by one on all rows, in a single scan."""
    counts = (
        value_counts(train, features, [fold], keep_missing=True)
        .withColumn(
            _SUBSET, F.expr(f"explode(array_remove(sequence(0, {n_folds:d}), {fold}))")
        )
        .groupBy(_SUBSET, "feature", "value", "category")
        .agg(F.sum("n").alias("n"))
    )
    return _build_encodings(
        counts, features, numeric_columns(train, features), subsets=n_folds + 1
    )


def encode(
    customers: DataFrame,
    inputs: DataFrame,
    keys: Sequence[str],
    inline_limit: int = INLINE_INPUTS,
) -> DataFrame:
    """Apply the output of :func:`fit_inputs`, producing scaled numeric columns and ``hot_inputs`` for categories.

    Up to ``inline_limit`` inputs are inlined in the query plan to avoid a shuffle. Larger tables are joined.
    """
    try:
        records = collect_bounded(inputs, inline_limit, "inputs")
    except TooManyRowsError:
        return _encode_by_join(customers, inputs, keys)
    encoding = Encoding.from_records(
        sorted(records, key=lambda record: record["input_index"])
    )
    lookups = sqltext.array_sql(
        encoding.category_lookups(map(str, range(len(encoding))))
    )
    return customers.selectExpr(
        *keys,
        *_scaled_sql(encoding),
        f"array_compact(CAST({lookups} AS array<int>)) AS hot_inputs",
    )


def _encode_by_join(
    customers: DataFrame, inputs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    records = collect_bounded(
        first_per_key(inputs, ["feature"], ["input_index"]),
        len(customers.columns),
        "features",
    )
    encoding = Encoding.from_records(
        sorted(records, key=lambda record: record["input_index"])
    )
    stack_args = [
        f"{sqltext.string(item.feature)}, {item.filled_sql()}"
        for item in encoding.inputs
        if item.category is not None
    ]
    values = customers.selectExpr(
        *keys,
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, category)",
    )
    joined = salted_lookup(values, inputs, ["feature", "category"], keys)
    active_indices = joined.groupBy(*keys).agg(
        F.sort_array(F.collect_list("input_index")).alias("hot_inputs")
    )
    return customers.join(active_indices, list(keys)).selectExpr(
        *keys, *_scaled_sql(encoding), "hot_inputs"
    )


def _scaled_sql(encoding: Encoding) -> list[str]:
    return [
        f"{item.sql()} AS {sqltext.quoted(item.feature)}"
        for item in encoding.inputs
        if item.category is None
    ]


def _build_encodings(
    counts: DataFrame,
    features: Sequence[str],
    numeric_cols: Sequence[str],
    subsets: int,
) -> list[Encoding]:
    records = (
        _build_inputs(counts, features, numeric_cols, subsets).toArrow().to_pylist()
    )
    records.sort(key=lambda record: (record["position"], record["category"]))
    return [
        Encoding.from_records(record for record in records if record[_SUBSET] == i)
        for i in range(subsets)
    ]


def _build_inputs(
    counts: DataFrame,
    features: Sequence[str],
    numeric_cols: Sequence[str],
    subsets: int,
) -> DataFrame:
    """Build the unindexed inputs for each row subset, with a feature ``position`` that puts numeric features first."""
    keys = [_SUBSET, "feature"]
    zero_counts = names_table(counts.sparkSession, "feature", numeric_cols).selectExpr(
        "feature", f"explode(sequence(0, {subsets - 1:d})) AS {_SUBSET}", "0L AS n"
    )
    counts = range_partition(
        counts.unionByName(zero_counts, allowMissingColumns=True),
        keys,
        ["value", "category"],
    )
    # Imputed values are all equal, so their effect on the mean and variance can be derived without a second pass.
    missing_ratio = "try_divide(n_gaps, n_values + n_gaps)"
    offset = "(median - mean_value)"
    variance = f"(1 - {missing_ratio}) * (try_divide(squares, n_values) + {missing_ratio} * {offset} * {offset})"
    numeric_inputs = summarize(
        counts.filter(F.col("feature").isin(list(numeric_cols))), keys, {"median": 50}
    ).selectExpr(
        *keys,
        "coalesce(median, 0D) AS fill_number",
        f"coalesce(mean_value + {missing_ratio} * {offset}, 0D) AS center",
        f"if(min_value < max_value, sqrt({variance}), 1D) AS spread",
    )
    categories = counts.filter("category IS NOT NULL")
    modes = categories.groupBy(*keys).agg(
        F.expr("min_by(category, (-n, category)) AS fill_text")
    )
    indicators = categories.select(*keys, "category").join(F.broadcast(modes), keys)
    feature_order = sqltext.array_sql(
        map(sqltext.string, dict.fromkeys([*numeric_cols, *features]))
    )
    return numeric_inputs.unionByName(indicators, allowMissingColumns=True).withColumn(
        "position", F.expr(f"array_position({feature_order}, feature)")
    )
