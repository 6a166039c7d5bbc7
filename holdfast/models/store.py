"""Save and load models as rows of a Parquet table with the ``served_models`` schema.

Each row stores the encoding and the parameters as plain values, so any model can be inspected with SQL and
loaded without executing serialised code. Besides ``linear``, ``trees`` and ``network`` there are three families:
``forest`` stores nodes whose leaf values sum to the probability, ``mixture`` stores its components as the rows of
one layer and their mixing proportions as weights, and ``prior`` stores its churn rate as the intercept.
"""

from __future__ import annotations

from dataclasses import asdict, fields
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from holdfast.models.encoding import Encoding
from holdfast.models.families import (
    LEAF,
    Layer,
    LinearModel,
    Mixture,
    Model,
    Network,
    PriorBaseline,
    TreeEnsemble,
)
from holdfast.sources import folders, sinks
from holdfast.sources.tables import SCHEMAS, from_records, read_with_table_schema


class ModelNotFoundError(LookupError):
    """Raised when the requested model has not been exported."""


def save_model(spark: SparkSession, model: Model, version: str, path: str) -> None:
    """Write the model as a single-row table."""
    record = {
        "model_version": version,
        "trained_at": datetime.now(UTC),
        "inputs": [asdict(input_feature) for input_feature in model.encoding.inputs],
        "intercept": 0.0,
        "weights": [],
        "nodes": [],
        "layers": [],
    }
    sinks.write_table(
        from_records(
            spark, [record | _serialize_parameters(model)], SCHEMAS["served_models"]
        ),
        path,
    )


def load_model(spark: SparkSession, path: str, version: str | None = None) -> Model:
    """Load a model from a model table. ``version`` is optional if the table contains only one model."""
    if not folders.exists(spark, path):
        raise ModelNotFoundError(f"no models at {path}")
    models_df = read_with_table_schema(spark, path, "served_models")
    matches = (
        (
            models_df
            if version is None
            else models_df.filter(F.col("model_version") == version)
        )
        .limit(2)
        .toArrow()
    )
    if matches.num_rows != 1:
        raise ModelNotFoundError(
            f"expected one model of version {version} at {path}, found {matches.num_rows or 'none'}"
        )

    record = matches.drop_columns("nodes").to_pylist()[0]
    encoding = Encoding.from_records(record["inputs"])
    intercept = record["intercept"]
    weights = np.array(record["weights"])
    layers = tuple(
        Layer(**{name: np.array(values or []) for name, values in layer.items()})
        for layer in record["layers"]
    )
    match record["family"]:
        case "linear":
            return LinearModel(encoding, weights, intercept)
        case "trees" | "forest" as family:
            nodes = pa.Table.from_struct_array(matches["nodes"][0].values)
            return ensemble_from_nodes(
                encoding, nodes, intercept, is_boosted=family == "trees"
            )
        case "network":
            return Network(encoding, layers)
        case "mixture":
            return Mixture(encoding, layers[0].matrix, layers[0].bias, weights)
        case "prior":
            return PriorBaseline(encoding, intercept)
        case family:
            raise ValueError(f"unknown model family {family!r}")


def ensemble_from_nodes(
    encoding: Encoding, nodes: pa.Table, intercept: float, *, is_boosted: bool
) -> TreeEnsemble:
    """Build a tree ensemble from an unordered node table that references children by per-tree node number."""
    nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])

    def get_column(name: str, fill_value: int = 0) -> np.ndarray:
        return np.asarray(nodes[name].fill_null(fill_value))

    tree_offsets = get_column("tree_no").astype(np.int64) << 32
    node_keys = tree_offsets + get_column("node_no")
    return TreeEnsemble(
        encoding,
        is_boosted,
        intercept,
        roots=np.flatnonzero(get_column("node_no") == 0),
        input_index=get_column("input_index", LEAF),
        threshold=get_column("threshold"),
        left=np.searchsorted(node_keys, tree_offsets + get_column("left_node")),
        right=np.searchsorted(node_keys, tree_offsets + get_column("right_node")),
        leaf_value=get_column("leaf_value"),
        cover=get_column("cover"),
    )


def _serialize_parameters(model: Model) -> dict[str, object]:
    match model:
        case LinearModel():
            return {
                "family": "linear",
                "intercept": model.intercept,
                "weights": model.weights.tolist(),
            }
        case TreeEnsemble():
            family = "trees" if model.is_boosted else "forest"
            return {
                "family": family,
                "intercept": model.intercept,
                "nodes": _node_records(model),
            }
        case Network():
            layers = [
                {
                    field.name: getattr(layer, field.name).tolist()
                    for field in fields(Layer)
                }
                for layer in model.layers
            ]
            return {"family": "network", "layers": layers}
        case Mixture():
            components = {
                "matrix": model.weights.tolist(),
                "bias": model.intercepts.tolist(),
            }
            return {
                "family": "mixture",
                "weights": model.shares.tolist(),
                "layers": [components],
            }
        case PriorBaseline():
            return {"family": "prior", "intercept": model.rate}
    raise TypeError(f"not a model: {model!r}")


def _node_records(model: TreeEnsemble) -> list[dict]:
    node_index = np.arange(len(model.cover))
    is_leaf = model.input_index == LEAF
    tree_no = np.searchsorted(model.roots, node_index, side="right") - 1
    root_index = model.roots[tree_no]
    nodes = {
        "tree_no": tree_no,
        "node_no": node_index - root_index,
        "input_index": pa.array(model.input_index, mask=is_leaf),
        "threshold": pa.array(model.threshold, mask=is_leaf),
        "left_node": pa.array(model.left - root_index, mask=is_leaf),
        "right_node": pa.array(model.right - root_index, mask=is_leaf),
        "leaf_value": pa.array(model.leaf_value, mask=~is_leaf),
        "cover": model.cover,
    }
    return pa.table(nodes).to_pylist()
