"""The input tables and their declared schemas.

A data directory stores each table as ``<name>.parquet``, either a single file or a directory of files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.schema import ATTRIBUTE_TYPES, LOGGED_TYPES, SNAPSHOT_TYPES, to_ddl
from holdfast.sources import folders

SCHEMAS = {
    "subscribers": f"row_no bigint, {to_ddl(SNAPSHOT_TYPES)}",
    "basic_extract": "line_no bigint, file_name string, raw_line string",
    "snapshot_extract": "line_no bigint, file_name string, raw_line string",
    "active_base": f"row_no bigint, cycle_month date, customer_id string, {to_ddl(ATTRIBUTE_TYPES)}",
    "cycle_outcomes": "outcome_id bigint, cycle_month date, customer_id string, churn int, reported_at timestamp",
    "score_requests": "request_id bigint, received_at timestamp, payload string",
    "inference_log": f"""prediction_id string, logged_at timestamp, customer_id string, model_version string,
        input_features struct<{to_ddl(LOGGED_TYPES)}>, prediction double, probability double, latency_ms double""",
    "feedback_submissions": """submission_id bigint, submitted_at timestamp, prediction_id string,
        actual_churn int, feedback_type string, comment_text string, rating int""",
    "log_lines": "line_no bigint, log_kind string, file_name string, raw_line string",
    "request_log": "logged_at timestamp, http_method string, endpoint string, status_code int, latency_ms double",
    "model_scores": """customer_id string, model_name string, split_name string, churn int, prediction int,
        probability double""",
    "model_runs": """run_id string, experiment_id string, run_name string, run_status string, start_time timestamp,
        params array<struct<param string, setting string>>, metrics array<struct<metric string, reading double>>""",
    "served_models": """model_version string, family string, trained_at timestamp,
        inputs array<struct<feature string, category string, fill_number double, fill_text string,
            center double, spread double>>,
        intercept double, weights array<double>,
        nodes array<struct<tree_no int, node_no int, input_index int, threshold double, left_node int,
            right_node int, leaf_value double, cover bigint>>,
        layers array<struct<matrix array<array<double>>, bias array<double>, norm_mean array<double>,
            norm_var array<double>, norm_gain array<double>, norm_shift array<double>>>""",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory."""
    return read_with_table_schema(spark, table_path(data_dir, table_name), table_name)


def read_with_table_schema(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Read Parquet files using the declared schema of the named table."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        folders.resolve_committed_path(spark, path)
    )


def compute_file_versions(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute a ``version`` per group of a file-backed DataFrame that changes when the group's source files do."""
    file_hash = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS stamp"
    return (
        df.selectExpr(*group_cols, file_hash)
        .distinct()
        .groupBy(*group_cols)
        .agg(F.bit_xor("stamp").alias("version"))
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    path = table_path(data_dir, table_name)
    if folders.is_file(spark, path):
        # The file stream source requires a directory or a glob, so use a glob that matches only this file.
        path = table_path(data_dir, "{" + table_name + "}")
    return spark.readStream.schema(SCHEMAS[table_name]).options(**options).parquet(path)


def from_records(
    spark: SparkSession,
    records: Sequence[Mapping[str, object]],
    schema: StructType | str,
) -> DataFrame:
    """Create a DataFrame from a few records, such as fitted weights or run metrics. Missing keys become null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return from_records(spark, [], schema)
