"""Reference implementation that evaluates stored model definitions independently of the library."""

from __future__ import annotations

import numpy as np

from tests.support import read_input, get_data_dir


class PlainModel:
    def __init__(self, record: dict):
        self.record = record
        self.nodes = {
            (node["tree_no"], node["node_no"]): node for node in record["nodes"]
        }

    @classmethod
    def served(cls, version: str) -> PlainModel:
        model_records = read_input(get_data_dir("sf0.001"), "served_models").to_pylist()
        return cls(
            next(
                record for record in model_records if record["model_version"] == version
            )
        )

    def encode(self, customer: dict) -> np.ndarray:
        vector = []
        for input_spec in self.record["inputs"]:
            value = customer.get(input_spec["feature"])
            if input_spec["category"] is None:
                vector.append(
                    (
                        (input_spec["fill_number"] if value is None else value)
                        - input_spec["center"]
                    )
                    / input_spec["spread"]
                )
            else:
                vector.append(
                    (input_spec["fill_text"] if value is None else value)
                    == input_spec["category"]
                )
        return np.array(vector)

    def probability(self, x: np.ndarray):
        margin = self.record["intercept"]
        if self.record["family"] == "linear":
            margin += x @ self.record["weights"]
        elif self.record["family"] == "trees":
            margin += self.tree_worth(x, range(len(x)))
        for layer in self.record["layers"]:
            z = x @ np.transpose(layer["matrix"]) + layer["bias"]
            if layer["norm_mean"]:
                z_norm = (z - layer["norm_mean"]) / np.sqrt(
                    np.add(layer["norm_var"], 1e-5)
                )
                x = np.maximum(0, z_norm * layer["norm_gain"] + layer["norm_shift"])
            margin = z[..., 0]
        return 1 / (1 + np.exp(-margin))

    def tree_worth(self, x: np.ndarray | None, observed_indices) -> float:
        def compute_expected_value(tree_no: int, node_no: int) -> float:
            node = self.nodes[tree_no, node_no]
            children = (node["left_node"], node["right_node"])
            if node["input_index"] is None:
                return node["leaf_value"]
            if node["input_index"] in observed_indices:
                return compute_expected_value(
                    tree_no, children[int(x[node["input_index"]] > node["threshold"])]
                )
            return (
                sum(
                    compute_expected_value(tree_no, child)
                    * self.nodes[tree_no, child]["cover"]
                    for child in children
                )
                / node["cover"]
            )

        return sum(
            compute_expected_value(tree_no, 0)
            for tree_no, node_no in self.nodes
            if node_no == 0
        )
