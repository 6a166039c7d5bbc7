"""Tests for vectorized tree ensemble scoring."""

import numpy as np
import pyarrow as pa

from holdfast.models.encoding import Encoding, InputFeature, SparseInputs
from holdfast.models.store import ensemble_from_nodes


def test_batches_feature_lookups_across_trees_of_different_depths(monkeypatch):
    encoding = Encoding(
        (
            InputFeature("x", None, 0.0, None, 0.0, 1.0),
            InputFeature("plan", "pre"),
            InputFeature("plan", "absent"),
        )
    )
    tree_specs = [
        [(0, None, None, None, None, 0.5)],
        [
            (0, 2, 0.5, 1, 2, None),
            (1, None, None, None, None, 1.0),
            (2, None, None, None, None, 99.0),
        ],
        [
            (0, 0, 1.0, 1, 2, None),
            (1, None, None, None, None, 2.0),
            (2, 1, 0.5, 3, 4, None),
            (3, None, None, None, None, 4.0),
            (4, None, None, None, None, 8.0),
        ],
    ]
    columns = [
        "tree_no",
        "node_no",
        "input_index",
        "threshold",
        "left_node",
        "right_node",
        "leaf_value",
        "cover",
    ]
    nodes = [
        dict(zip(columns, (tree_no, *node, 1), strict=True))
        for tree_no, spec in enumerate(tree_specs * 10)
        for node in spec
    ]
    model = ensemble_from_nodes(
        encoding, pa.Table.from_pylist(nodes), 0.25, is_boosted=True
    )
    table = pa.table({"x": [1.0, 2.0, 2.0], "plan": ["pre", "other", "pre"]})
    lookups = []

    def getitem_spy(inputs, indices, original_getitem=SparseInputs.__getitem__):
        lookups.append(indices)
        return original_getitem(inputs, indices)

    monkeypatch.setattr(SparseInputs, "__getitem__", getitem_spy)
    for inputs in (*encoding.blocks(table), encoding.matrix(table)):
        assert np.array_equal(model.output(inputs), [35.25, 55.25, 95.25])
    assert len(lookups) == 2
