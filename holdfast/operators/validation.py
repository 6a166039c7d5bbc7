"""Validation rules for requests, whole tables, logged responses and feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import json, sqltext
from holdfast.functions.text import DECIMAL_PATTERN
from holdfast.plans.lineage import evaluate_once
from holdfast.plans.ordered import first_per_key
from holdfast.schema import ATTRIBUTES, NUMERIC_ATTRIBUTES, TEXT_ATTRIBUTES

# Inclusive bounds for numeric attributes; None means unbounded. Unlisted attributes must be non-negative.
LIMITS = {
    "age": (0, 120),
    "price_increase_last_3m": (None, None),
    "months_to_contract_end": (None, None),
    "months_to_loyalty_end": (None, None),
    "avg_signal_quality": (0, 5),
    "call_drop_rate": (0, 1),
    "installation_delay_days": (None, None),
    "usage_delta_pct": (None, None),
    "active_days_30d": (0, 30),
    "night_usage_pct": (0, 100),
    "usage_trend_3m": (None, None),
    "bill_variation_pct": (None, None),
    "marketing_open_rate": (0, 100),
    "nps_score": (0, 10),
    "csat_score": (1, 5),
}
BINARY_ATTRIBUTES = tuple(
    name
    for name in NUMERIC_ATTRIBUTES
    if name.startswith(("is_", "has_")) or name.endswith("_flag")
)
RATING_RANGE = (1, 5)
RESPONSE_FIELDS = ("probability", "prediction", "model_version")


def check_limits(df: DataFrame) -> DataFrame:
    """Add ``is_valid`` and ``violations`` (``attribute``, ``rule_name`` and ``bad_value`` per invalid number)."""
    columns = set(df.columns)
    rules = {
        name: _violated_rule_sql(name) for name in NUMERIC_ATTRIBUTES if name in columns
    }
    checks_sql = sqltext.array_sql(
        f"struct('{name}' AS attribute, {rule} AS rule_name, double({name}) AS bad_value)"
        for name, rule in rules.items()
    )
    return df.selectExpr(
        "*",
        f"coalesce({', '.join(rules.values())}) IS NULL AS is_valid",
        f"filter({checks_sql}, entry -> entry.rule_name IS NOT NULL) AS violations",
    )


def check_requests(requests_df: DataFrame) -> DataFrame:
    """Parse and validate each request's JSON ``payload``, adding the attributes, ``violations`` and ``is_valid``.

    ``violations`` lists the attributes that have the wrong type or are out of range, or just ``payload`` if it
    is not a JSON object. Numeric attributes also accept plain decimal strings and booleans.
    """
    payload = F.col("payload")
    input_cols = [sqltext.quoted(name) for name in requests_df.columns]
    with_keys_df = requests_df.withColumn(
        "_keys", evaluate_once(json.object_keys(payload))
    )
    parsed_df = with_keys_df.select(
        "*", json.parse_json_fields(payload, json.variant_schema(ATTRIBUTES))
    )
    typed_df = parsed_df.selectExpr(
        *input_cols,
        "_keys",
        *(f"{name} AS _sent_{name}" for name in ATTRIBUTES),
        *(f"{_request_value_sql(name)} AS {name}" for name in ATTRIBUTES),
    )
    violations_sql = sqltext.array_sql(
        f"if({_is_invalid_sql(name)}, '{name}', '')" for name in sorted(ATTRIBUTES)
    )
    return typed_df.selectExpr(
        *input_cols,
        *ATTRIBUTES,
        f"nvl2(_keys, array_remove({violations_sql}, ''), array('payload')) AS violations",
    ).withColumn("is_valid", F.size("violations") == 0)


def check_live_responses(log_df: DataFrame) -> DataFrame:
    """Deduplicate and validate the inference log. See :func:`check_archived_responses` for the output columns."""
    deduplicated_df = first_per_key(log_df, ["prediction_id"], ["logged_at"])
    responses_df = deduplicated_df.selectExpr(
        "*", "prediction_id AS record_id", "true AS is_record", "true AS has_risk_level"
    )
    return _with_response_violations(
        responses_df,
        f"to_json(struct({', '.join(log_df.columns)}), map('timeZone', 'UTC'))",
    )


def check_archived_responses(lines_df: DataFrame) -> DataFrame:
    """Validate each JSON line's nested ``response`` object if present, otherwise its top-level fields.

    A nested response must also have a ``risk_level``. Returns ``record_id``, ``is_valid`` and ``violations``,
    which lists the missing or invalid fields, or just ``record`` if the line is not a JSON object. Valid records
    include their typed fields and invalid records include their raw ``content``.
    """
    raw_line = F.col("raw_line")
    nested_fields = (
        "churn_probability",
        "churn_prediction",
        *RESPONSE_FIELDS[1:],
        "risk_level",
    )
    parsed_df = (
        lines_df.select(
            "line_no",
            "raw_line",
            json.parse_json_fields(raw_line, json.variant_schema(RESPONSE_FIELDS)),
        )
        .select(
            "*",
            json.parse_json_fields(
                raw_line, f"response struct<{json.variant_schema(nested_fields)}>"
            ),
        )
        .withColumn("is_record", evaluate_once(json.object_keys(raw_line).isNotNull()))
        .selectExpr(
            "string(line_no) AS record_id",
            "raw_line",
            "is_record",
            f"response IS NULL OR {json.string_sql('response.risk_level')} IS NOT NULL AS has_risk_level",
            "if(response IS NULL, probability, response.churn_probability) AS probability",
            "if(response IS NULL, prediction, coalesce(response.churn_prediction, response.prediction)) AS prediction",
            "if(response IS NULL, model_version, response.model_version) AS model_version",
        )
    )
    numeric_cols = {
        name: F.expr(_parse_number_sql(name)) for name in ("probability", "prediction")
    }
    return _with_response_violations(
        parsed_df.withColumns(
            {**numeric_cols, "model_version": F.expr(json.string_sql("model_version"))}
        ),
        "raw_line",
    )


def check_feedback(submissions_df: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each feedback submission, or null if it is accepted."""
    return submissions_df.withColumn(
        "reason",
        F.when(F.col("prediction_id").isNull(), "no prediction_id")
        .when(F.col("feedback_type").isNull(), "no feedback_type")
        .when(~F.col("rating").between(*RATING_RANGE), "rating out of range"),
    )


def _with_response_violations(responses_df: DataFrame, content_sql: str) -> DataFrame:
    rules = {
        "model_version": "model_version IS NOT NULL",
        "prediction": "prediction IN (0, 1)",
        "probability": "probability BETWEEN 0 AND 1",
        "risk_level": "has_risk_level",
    }
    violations_sql = sqltext.array_sql(
        f"if({rule}, '', '{name}')" for name, rule in rules.items()
    )
    return (
        responses_df.selectExpr(
            "*",
            f"if(is_record, array_remove({violations_sql}, ''), array('record')) AS violations",
        )
        .withColumn("is_valid", F.size("violations") == 0)
        .selectExpr(
            "record_id",
            "is_valid",
            "violations",
            "if(is_valid, probability, NULL) AS probability",
            "if(is_valid, try_cast(prediction AS int), NULL) AS prediction",
            "if(is_valid, model_version, NULL) AS model_version",
            f"if(is_valid, NULL, {content_sql}) AS content",
        )
    )


def _violated_rule_sql(col_name: str) -> str:
    value_sql = f"nanvl(double({col_name}), double(NULL))"
    if col_name in BINARY_ATTRIBUTES:
        return f"if({value_sql} != 0 AND {value_sql} != 1, 'not_binary', NULL)"
    lower, upper = map(sqltext.number, LIMITS.get(col_name, (0, None)))
    return f"CASE WHEN {value_sql} < {lower} THEN 'below_minimum' WHEN {value_sql} > {upper} THEN 'above_maximum' END"


def _request_value_sql(col_name: str) -> str:
    return (
        json.string_sql(col_name)
        if col_name in TEXT_ATTRIBUTES
        else _parse_number_sql(col_name)
    )


def _parse_number_sql(col_name: str) -> str:
    return f"if({json.string_sql(col_name)} NOT RLIKE r'{DECIMAL_PATTERN}', NULL, try_cast({col_name} AS double))"


def _is_invalid_sql(col_name: str) -> str:
    wrong_type_sql = f"{col_name} IS NULL AND array_contains(_keys, '{col_name}') AND NOT is_variant_null(_sent_{col_name})"
    return (
        wrong_type_sql
        if col_name in TEXT_ATTRIBUTES
        else f"{wrong_type_sql} OR {_violated_rule_sql(col_name)} IS NOT NULL"
    )
