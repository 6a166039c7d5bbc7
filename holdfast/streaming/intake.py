"""Streaming queries that validate records, append valid ones to a JSON Lines log and quarantine the rest.

Each micro-batch is written to a directory named by its batch ID, so replaying a batch is idempotent.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.models.families import Model
from holdfast.models.scoring import score_for_serving
from holdfast.operators.cleaning import clean_values
from holdfast.operators.validation import check_feedback, check_requests
from holdfast.plans.lineage import cached
from holdfast.schema import ATTRIBUTES
from holdfast.sources import folders, sinks
from holdfast.sources.tables import create_empty_df
from holdfast.streaming.runner import AVAILABLE_NOW, Pace

_AUDIT_SCHEMA = """request_id bigint, timestamp timestamp, prediction_id string, probability double, prediction int,
    risk_level string, model_version string"""
_FEEDBACK_SCHEMA = """submission_id bigint, feedback_id string, timestamp timestamp, prediction_id string,
    actual_churn int, feedback_type string, comment string, rating int"""


def score_requests(
    requests: DataFrame,
    model: Model,
    model_version: str,
    output_dir: str,
    config: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score each valid request once and append it to an audit log that the inference-log reader can load.

    ``latency_ms`` is the measured time from the start of a request's micro-batch until its scores are ready.
    ``queued_ms`` is how long the request waited before the micro-batch started.
    """

    @contextmanager
    def build_audit_records(
        validated_df: DataFrame, start_time: float
    ) -> Iterator[DataFrame]:
        valid_df = validated_df.filter("is_valid").selectExpr(
            "*", f"struct({', '.join(ATTRIBUTES)}) AS input_features"
        )
        passthrough_cols = ["request_id", "received_at", "input_features"]
        with cached(
            score_for_serving(
                clean_values(valid_df),
                model,
                model_version,
                passthrough_cols,
                key="request_id",
            )
        ) as scored_df:
            elapsed_seconds = time.monotonic() - start_time
            queued_ms = (time.time() - elapsed_seconds) * 1000 - F.unix_micros(
                "received_at"
            ) / 1000
            yield scored_df.select(
                _deterministic_id("prediction", "request_id").alias("prediction_id"),
                "request_id",
                F.col("received_at").alias("timestamp"),
                "model_version",
                "input_features",
                "prediction",
                F.col("churn_probability").alias("probability"),
                "risk_level",
                F.lit(round(elapsed_seconds * 1000, 2)).alias("latency_ms"),
                F.round(F.greatest(queued_ms, F.lit(0)), 2).alias("queued_ms"),
            )

    def select_rejected(validated_df: DataFrame) -> DataFrame:
        return validated_df.filter("NOT is_valid").select(
            "request_id", "received_at", "payload", "violations"
        )

    validated_df = check_requests(
        config.once_each(requests, "request_id", "received_at")
    )
    log_df = _log_or_quarantine(
        validated_df,
        build_audit_records,
        select_rejected,
        _AUDIT_SCHEMA,
        output_dir,
        config,
    )
    return log_df.withColumnsRenamed(
        {"timestamp": "received_at", "probability": "churn_probability"}
    )


def ingest_feedback(
    submissions: DataFrame, output_dir: str, config: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append each accepted submission once to a log that the feedback-log reader can load."""

    def build_log_records(
        validated_df: DataFrame, _start_time: float
    ) -> AbstractContextManager[DataFrame]:
        return nullcontext(
            validated_df.filter("reason IS NULL")
            .select(
                _deterministic_id("feedback", "submission_id").alias("feedback_id"),
                *submissions.columns,
            )
            .withColumnsRenamed(
                {"submitted_at": "timestamp", "comment_text": "comment"}
            )
        )

    def select_rejected(validated_df: DataFrame) -> DataFrame:
        return validated_df.filter("reason IS NOT NULL")

    validated_df = check_feedback(
        config.once_each(submissions, "submission_id", "submitted_at")
    )
    log_df = _log_or_quarantine(
        validated_df,
        build_log_records,
        select_rejected,
        _FEEDBACK_SCHEMA,
        output_dir,
        config,
    )
    return log_df.withColumnsRenamed(
        {"timestamp": "submitted_at", "comment": "comment_text"}
    )


def _deterministic_id(namespace: str, source_id_col: str) -> Column:
    """Return a hash-based ID that is stable across retries and reruns."""
    return F.substring(
        F.sha2(F.concat_ws(":", F.lit(namespace), source_id_col), 256), 1, 32
    )


def _log_or_quarantine(
    validated_df: DataFrame,
    build_log_records: Callable[[DataFrame, float], AbstractContextManager[DataFrame]],
    select_rejected: Callable[[DataFrame], DataFrame],
    schema: str,
    output_dir: str,
    config: Pace,
) -> DataFrame:
    """Run the stream, logging accepted records and quarantining the rest, and return the log read with ``schema``.

    ``build_log_records`` receives a micro-batch and the monotonic time at which its processing started.
    """
    spark = validated_df.sparkSession
    log_dir = f"{output_dir}/log"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        with cached(batch_df), build_log_records(batch_df, start_time) as records:
            sinks.write_if_absent(records, f"{log_dir}/{batch_id:010d}", "json")
            sinks.write_if_absent(
                select_rejected(batch_df), f"{output_dir}/quarantine/batch={batch_id}"
            )

    config.run(validated_df, process_batch, output_dir)
    if not folders.list_folder(spark, log_dir):
        return create_empty_df(spark, schema)
    return spark.read.options(
        recursiveFileLookup=True, **sinks.FORMAT_OPTIONS["json"]
    ).json(log_dir, schema)
