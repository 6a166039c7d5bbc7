"""Scoring for cleaned customer records. Requires no shuffle and supports both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from holdfast.functions import sqltext
from holdfast.functions.labels import predicted_class, risk_level
from holdfast.functions.numbers import sigmoid
from holdfast.functions.randomness import keyed_uniform
from holdfast.models.encoding import INLINE_INPUTS, Encoding, SparseInputs
from holdfast.models.families import LinearModel, Mixture, Model, PriorBaseline
from holdfast.plans.tasks import map_batches, matrix_to_list_array
from holdfast.schema import ID


def score(
    customers: DataFrame, model: Model, keep: Sequence[str], key: str = ID
) -> DataFrame:
    """Return the ``keep`` columns with each row's ``probability`` and 0/1 ``prediction``.

    Stochastic models are seeded by ``key`` so that predictions are deterministic. ``keep`` must include ``key``.
    """
    probability = F.col("probability")
    if isinstance(model, PriorBaseline):
        scored_df = customers.select(
            *keep,
            (keyed_uniform("prior", key) < model.rate)
            .cast("double")
            .alias("probability"),
        )
    elif isinstance(model, LinearModel) and len(model.encoding) <= INLINE_INPUTS:
        scored_df = customers.select(
            *keep, sigmoid(F.expr(_margin_sql(model))).alias("probability")
        )
    else:
        scored_df = map_inputs(
            customers,
            model.encoding,
            keep,
            lambda x: [model.probability(x)],
            {"probability": "double"},
        )

    if isinstance(model, Mixture):
        return scored_df.withColumn(
            "prediction", (keyed_uniform("mixture", key) < probability).cast("int")
        )
    return scored_df.withColumn("prediction", predicted_class(probability))


def score_for_serving(
    customers: DataFrame, model: Model, version: str, keep: Sequence[str], key: str = ID
) -> DataFrame:
    """Return scores in the serving schema. The prediction and risk level use the unrounded probability."""
    return score(customers, model, keep, key).select(
        *keep,
        F.round("probability", 4).alias("churn_probability"),
        "prediction",
        risk_level(F.col("probability")).alias("risk_level"),
        F.lit(version).alias("model_version"),
    )


def input_vectors(
    customers: DataFrame, encoding: Encoding, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns with each row's encoded inputs as a Spark ML sparse vector, ``features``."""
    return map_inputs(
        customers,
        encoding,
        keep,
        lambda inputs: [_to_sparse_vectors(inputs)],
        {"features": VectorUDT()},
    )


def map_inputs(
    customers: DataFrame,
    encoding: Encoding,
    keep: Sequence[str],
    compute: Callable[[SparseInputs], Sequence[np.ndarray | pa.Array]],
    output_types: Mapping[str, DataType | str],
) -> DataFrame:
    """Encode the rows in blocks, apply ``compute`` to each block and append its outputs to the ``keep`` columns.

    ``output_types`` gives the column name and type of each output. A matrix becomes an array column.
    """
    keep_cols = list(keep)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for inputs in encoding.blocks(batch):
                outputs = [
                    matrix_to_list_array(arr) if getattr(arr, "ndim", 1) == 2 else arr
                    for arr in compute(inputs)
                ]
                yield pa.record_batch(
                    [*batch[inputs.rows].select(keep_cols).columns, *outputs],
                    names=[*keep_cols, *output_types],
                )

    input_df = customers.selectExpr(
        *map(sqltext.quoted, dict.fromkeys([*keep_cols, *encoding.features]))
    )
    schema = StructType([input_df.schema[name] for name in keep_cols])
    for name, data_type in output_types.items():
        schema.add(
            name,
            DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type,
        )
    return map_batches(input_df, process_batches, schema)


def _to_sparse_vectors(inputs: SparseInputs) -> pa.Array:
    rows, columns = np.nonzero(inputs.values)
    offsets = np.searchsorted(rows, np.arange(len(inputs) + 1))
    field_arrays = [
        np.zeros(len(inputs), np.int8),
        np.full(len(inputs), inputs.width, np.int32),
        pa.ListArray.from_arrays(offsets, inputs.indexes[columns].astype(np.int32)),
        pa.ListArray.from_arrays(offsets, inputs.values[rows, columns]),
    ]
    vector_type = to_arrow_type(VectorUDT.sqlType())
    return pa.StructArray.from_arrays(
        field_arrays, [field.name for field in vector_type]
    ).cast(vector_type)


def _margin_sql(model: LinearModel) -> str:
    """Build a single SQL expression for a linear model's log-odds, so that scoring stays in the JVM."""
    numeric_terms = [
        f"({feature.filled_sql()} - {sqltext.number(feature.center)}) * {sqltext.number(weight / feature.spread)}"
        for feature, weight in zip(model.encoding.inputs, model.weights, strict=True)
        if feature.category is None
    ]
    categorical_terms = [
        f"coalesce({lookup}, 0D)"
        for lookup in model.encoding.category_lookups(
            map(sqltext.number, model.weights)
        )
    ]
    return " + ".join(
        [sqltext.number(model.intercept), *numeric_terms, *categorical_terms]
    )
