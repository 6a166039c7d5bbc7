"""Parse JSON Lines prediction and feedback logs from a DataFrame of raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import json
from holdfast.functions.labels import UNKNOWN
from holdfast.functions.numbers import first_match
from holdfast.functions.text import iso_instant
from holdfast.plans.lineage import evaluate_once
from holdfast.schema import ATTRIBUTES, TEXT_ATTRIBUTES

# JSON keys that may hold a line's features. The first one present takes precedence.
LAYOUTS = ("input", "input_features")


def parse_inference_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line once, for use by :func:`extract_logged_features` and :func:`get_malformed_lines`.

    A value with the wrong JSON type becomes null without affecting the line's other fields.
    """
    line = F.col("raw_line")
    schema = ", ".join(
        [
            "timestamp variant",
            *(f"{key} struct<{json.variant_schema(ATTRIBUTES)}>" for key in LAYOUTS),
        ]
    )
    return (
        lines_df.withColumn("keys", evaluate_once(json.object_keys(line)))
        .withColumn(
            "layout",
            first_match((F.array_contains("keys", key), key) for key in LAYOUTS),
        )
        .withColumn(
            "malformed",
            F.when(
                F.col("keys").isNull(), F.struct("file_name", "line_no", "raw_line")
            ),
        )
        .select("line_no", "layout", "malformed", json.parse_json_fields(line, schema))
        .withColumn(
            "features",
            first_match((F.col("layout") == key, F.col(key)) for key in LAYOUTS),
        )
        .withColumn("logged_at", iso_instant(F.expr(json.string_sql("`timestamp`"))))
        .selectExpr(
            "malformed",
            "line_no",
            "if(features IS NULL, NULL, layout) AS layout",
            "logged_at",
            *(f"{_attribute_sql(name)} AS {name}" for name in ATTRIBUTES),
        )
    )


def extract_logged_features(parsed_df: DataFrame) -> DataFrame:
    """Return ``line_no``, ``layout``, ``logged_at`` and the attributes of each inference line with a feature object."""
    return parsed_df.filter("layout IS NOT NULL").drop("malformed")


def get_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that are not a single JSON object, with their source file and line number."""
    return parsed_df.filter("malformed IS NOT NULL").select("malformed.*")


def parse_feedback_records(lines_df: DataFrame) -> DataFrame:
    """Extract ``feedback_type``, ``has_outcome`` and ``rating`` from each well-formed line of a feedback log."""
    line = F.col("raw_line")
    return (
        lines_df.filter(json.object_keys(line).isNotNull())
        .select(
            json.parse_json_fields(
                line, json.variant_schema(["feedback_type", "actual_churn", "rating"])
            )
        )
        .selectExpr(
            f"coalesce({json.string_sql('feedback_type')}, '{UNKNOWN}') AS feedback_type",
            "actual_churn IS NOT NULL AND NOT is_variant_null(actual_churn) AS has_outcome",
            f"{json.number_sql('rating')} AS rating",
        )
    )


def _attribute_sql(name: str) -> str:
    field = f"features.{name}"
    return (
        f"nullif({json.string_sql(field)}, '')"
        if name in TEXT_ATTRIBUTES
        else json.number_sql(field)
    )
