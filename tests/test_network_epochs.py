"""Tests for input encoding across neural network training epochs."""

from dataclasses import dataclass

from pyspark.sql import functions as F

from holdfast.models import network
from holdfast.models.encoding import Encoding, InputFeature


def test_each_shard_is_encoded_once_across_epochs(spark):
    encode_count = spark.sparkContext.accumulator(0)

    @dataclass(frozen=True)
    class CountingInputFeature:
        feature: str = "x"
        category: None = None
        fill_number: float = 0.0
        center: float = 0.0

        @property
        def spread(self):
            encode_count.add(1)
            return 100.0

    df = spark.range(200).selectExpr(
        "string(id) AS customer_id", "int(id % 2) AS churn", "id AS x", "'pre' AS plan"
    )
    encoding = Encoding((CountingInputFeature(), InputFeature("plan", "pre")))
    settings = network.NetworkSettings(min_shards=2, max_epochs=3)
    _, history = network.fit_network(df, F.col("x") % 10 == 0, encoding, settings)
    assert (len(history), encode_count.value) == (3, 2)


def test_supports_all_numeric_or_all_categorical_features(spark):
    df = spark.range(50).selectExpr(
        "string(id) AS customer_id", "int(id % 2) AS churn", "id AS x", "'pre' AS plan"
    )
    for feature in (
        InputFeature("x", None, 0.0, None, 0.0, 50.0),
        InputFeature("plan", "pre"),
    ):
        _, (epoch,) = network.fit_network(
            df,
            F.lit(False),
            Encoding((feature,)),
            network.NetworkSettings(max_epochs=1),
        )
        assert 0 < epoch.train_loss < 2
