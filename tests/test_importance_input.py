"""Tests for how feature importance ranking reads its input."""

from holdfast.models import trees
from holdfast.models.encoding import Encoding, InputFeature


def test_both_ensembles_share_one_encoding_pass(spark, monkeypatch):
    rows_encoded = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_encoded.add(batch.num_rows)
            yield batch

    def counting_input_vectors(df, *args, input_vectors=trees.input_vectors):
        return input_vectors(df.mapInArrow(count_rows, df.schema), *args)

    monkeypatch.setattr(trees, "input_vectors", counting_input_vectors)
    df = spark.range(100).selectExpr(
        "string(id) AS customer_id", "int(id > 60) AS churn", "id AS x"
    )
    row = trees.importance_consensus(
        df, Encoding((InputFeature("x", None, 0.0, None, 0.0, 1.0),)), trees=1
    ).first()
    assert (
        row["forest_importance"],
        row["boosting_importance"],
        rows_encoded.value,
    ) == (1, 1, 100)
