"""Read text files into a DataFrame of numbered lines, the input to the CSV and JSON Lines parsers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.plans.bounded import broadcast_if_small
from holdfast.plans.lineage import stage_as_parquet
from holdfast.plans.ordered import running_totals, range_partition
from holdfast.sources import folders
from holdfast.sources.tables import from_records

LINE_SCHEMA = "line_no bigint, file_name string, raw_line string"


def read_lines(
    spark: SparkSession, path: str, *, missing_ok: bool = False
) -> DataFrame:
    """Read all lines under ``path``, numbered from 1 by file name and then by position in the file.

    Each task reads a file block sequentially, so a line's number is its position in the block plus the
    line counts of the preceding blocks. This avoids sorting the lines themselves.
    """
    if missing_ok and not folders.exists(spark, path):
        return from_records(spark, [], LINE_SCHEMA)
    block_keys = ["file_name", "block_start"]
    lines_df = stage_as_parquet(
        spark.read.text(path, recursiveFileLookup=True).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS block_start",
            "monotonically_increasing_id() AS place",
            "value AS raw_line",
        )
    )
    block_counts_df = lines_df.groupBy(*block_keys).agg(
        F.count("*").alias("n"), F.min("place").alias("first_place")
    )
    offsets_df = running_totals(
        range_partition(block_counts_df, [], block_keys), [], block_keys, ["n"]
    ).selectExpr(*block_keys, "n_before - first_place + 1 AS offset")
    return lines_df.join(broadcast_if_small(offsets_df), block_keys).selectExpr(
        "place + offset AS line_no", "file_name", "raw_line"
    )
