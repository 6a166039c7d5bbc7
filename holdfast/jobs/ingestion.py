"""Jobs that load extracts and logs into typed tables and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.text import strict_date
from holdfast.jobs.inputs import log_lines
from holdfast.operators.cleaning import pack_activity
from holdfast.operators.validation import (
    check_archived_responses,
    check_limits,
    check_live_responses,
    check_requests,
)
from holdfast.plans.lineage import stage_as_parquet
from holdfast.schema import (
    BASIC_EXTRACT_TYPES,
    DATE_COLUMNS,
    ID,
    MONTH,
    ROW_ORDER,
    SNAPSHOT_TYPES,
)
from holdfast.sources import extracts, logs
from holdfast.sources.folders import resolve_output_folder
from holdfast.sources.lines import read_lines
from holdfast.sources.sinks import write_table, write_tables
from holdfast.sources.tables import read_table, table_path


def ingest_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_path: str | None = None,
) -> DataFrame:
    """Parse the full snapshot CSV, or the files at ``csv_path``, into a typed table and quarantine malformed lines.

    The output can be used as a data directory. Its ``subscribers`` table preserves line order in ``row_no`` and
    stores dates as raw strings.
    """
    output_path = resolve_output_folder(spark, output_dir)
    lines = (
        read_lines(spark, csv_path)
        if csv_path
        else read_table(spark, data_dir, "snapshot_extract")
    )
    parsed = stage_as_parquet(
        extracts.parse_lines(lines, SNAPSHOT_TYPES, dialect=extracts.SNAPSHOT_DIALECT)
    )
    write_table(
        extracts.rejected_lines(parsed), f"{output_path}/subscribers_quarantine"
    )
    snapshot = extracts.accepted_records(parsed).withColumnRenamed("line_no", ROW_ORDER)
    written = write_table(
        snapshot, table_path(output_path, "subscribers")
    ).withColumnRenamed(ROW_ORDER, "line_no")
    return pack_activity(
        written.withColumns({name: strict_date(F.col(name)) for name in DATE_COLUMNS})
    )


def ingest_basic_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_path: str | None = None,
) -> DataFrame:
    """Parse the legacy 22-column CSV extracts into a typed table and quarantine malformed lines."""
    output_path = resolve_output_folder(spark, output_dir)
    lines = (
        read_lines(spark, csv_path)
        if csv_path
        else read_table(spark, data_dir, "basic_extract")
    )
    parsed = stage_as_parquet(extracts.parse_lines(lines, BASIC_EXTRACT_TYPES))
    accepted = extracts.accepted_records(parsed)
    rejected = extracts.rejected_lines(parsed)
    written, _ = write_tables(
        output_path, basic_customers=accepted, basic_customers_quarantine=rejected
    )
    return written


def ingest_inference_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    log_path: str | None = None,
) -> DataFrame:
    """Parse inference logs in either format into a table of production input features."""
    output_path = resolve_output_folder(spark, output_dir)
    lines = log_lines(spark, data_dir, "inference", log_path)
    parsed = stage_as_parquet(logs.parse_inference_lines(lines))
    features = logs.extract_logged_features(parsed)
    malformed = logs.get_malformed_lines(parsed)
    written, _ = write_tables(
        output_path, logged_features=features, logged_features_quarantine=malformed
    )
    return pack_activity(written)


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate scoring requests, report field-level violations and quarantine invalid requests."""
    validated = check_requests(
        read_table(spark, data_dir, "score_requests")
        .select("request_id", "payload")
        .distinct()
    )
    results = stage_as_parquet(
        validated.selectExpr(
            "request_id",
            "is_valid",
            "violations",
            "if(is_valid, NULL, payload) AS payload",
        )
    )
    write_table(
        results.filter("NOT is_valid").drop("is_valid"),
        f"{resolve_output_folder(spark, output_dir)}/requests_quarantine",
    )
    return results.drop("payload")


def validate_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    log_path: str | None = None,
) -> DataFrame:
    """Validate live and archived prediction responses and quarantine invalid ones."""
    live = check_live_responses(
        read_table(spark, data_dir, "inference_log")
    ).selectExpr("'live' AS origin", "*")
    archived = check_archived_responses(
        log_lines(spark, data_dir, "inference", log_path)
    )
    results = stage_as_parquet(
        live.unionByName(archived.withColumn("origin", F.lit("archive")))
    )
    write_tables(
        resolve_output_folder(spark, output_dir),
        valid_responses=results.filter("is_valid").drop(
            "is_valid", "violations", "content"
        ),
        responses_quarantine=results.filter("NOT is_valid").select(
            "origin", "record_id", "violations", "content"
        ),
    )
    return results.drop("content")


def validate_active_base(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the monthly customers into valid and quarantined rows, and return every out-of-range value."""
    output_path = resolve_output_folder(spark, output_dir)
    validated = check_limits(read_table(spark, data_dir, "active_base"))
    valid = validated.filter("is_valid").drop("is_valid", "violations")
    invalid = validated.filter("NOT is_valid").drop("is_valid")
    _, quarantined = write_tables(
        output_path, active_base_valid=valid, active_base_quarantine=invalid
    )
    return quarantined.select(ROW_ORDER, MONTH, ID, F.inline("violations"))
