"""Sort-based exact deduplication, using only DataFrame functions.

Two texts are duplicates if they are equal after removing ASCII whitespace. Rows are range-partitioned on sampled
boundaries, Spark's external sort makes duplicates adjacent, and each row's full content is compared with the
previous row's. Hash collisions cannot affect the result.

The partition key holds a prefix of the content and a hash of all of it. This keeps the sample small however long
the texts are, and still distributes texts with a common prefix. Heavily duplicated content is salted and sorted
as several runs, whose first rows are then sorted and compared in a second pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.words import ASCII_WHITESPACE
from holdfast.plans.bounded import broadcast_if_small
from holdfast.plans.lineage import stage_as_parquet

RUN_ROWS = 256

_SPLITTER_BYTES = 32
_RANGE_KEYS = ("opening", "fingerprint", "salt")


def mark_duplicates(docs: DataFrame, run_rows: int = RUN_ROWS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the content's ``text_sha256`` for each input row.

    Among duplicates, the text with the most code points is kept, with ties broken by smallest id, nulls last.
    Null, empty and blank texts are treated as equal. Identical rows are counted separately, and only one is kept.
    """
    resolved = _resolve_duplicates(
        docs.select("doc_id", "text"), run_rows, with_rows=False
    )
    return resolved.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_duplicates(docs: DataFrame, run_rows: int = RUN_ROWS) -> DataFrame:
    """Return the rows that :func:`mark_duplicates` keeps, with all their columns."""
    return (
        _resolve_duplicates(docs, run_rows, with_rows=True)
        .filter("kept")
        .select("row.*")
    )


def _resolve_duplicates(
    docs: DataFrame, run_rows: int, *, with_rows: bool
) -> DataFrame:
    text = F.coalesce("row.text", F.lit(""))
    content = _remove_whitespace(text).alias("content")
    keyed = docs.select(F.struct("*").alias("row")).select("row", content)
    keyed = keyed.select(
        "row",
        F.substring("content", 1, _SPLITTER_BYTES).alias("opening"),
        F.xxhash64("content").alias("fingerprint"),
    )
    # Recompute the content after the shuffle so that each text is sent over the network only once.
    partitioned = _salt_hot_keys(keyed, run_rows).repartitionByRange(*_RANGE_KEYS)
    rows = partitioned.select(
        "*",
        "row.doc_id",
        content,
        F.length(text).alias("n_chars"),
        F.lit(1).alias("group_size"),
    )
    is_salted = F.col("salt").isNotNull()
    runs = stage_as_parquet(
        _mark_first_per_content(rows, _RANGE_KEYS).select(
            "doc_id",
            "n_chars",
            "keep_id",
            "group_size",
            "kept",
            F.sha2("content", 256).alias("text_sha256"),
            F.when(is_salted, F.struct(*_RANGE_KEYS, "run_no")).alias("run"),
            F.when(is_salted & F.col("kept"), F.col("content")).alias("content"),
            *([F.when(F.col("kept"), F.col("row")).alias("row")] if with_rows else []),
        )
    )
    salted_runs = runs.filter(F.col("run").isNotNull())
    first_rows = _mark_first_per_content(
        salted_runs.filter("kept"), ["run.opening", "run.fingerprint"]
    )
    run_results = broadcast_if_small(
        first_rows.select(
            "run", "keep_id", "group_size", F.col("kept").alias("run_wins")
        )
    )
    joined = salted_runs.drop("keep_id", "group_size").join(run_results, "run")
    joined = joined.withColumn("kept", F.col("kept") & F.col("run_wins")).drop(
        "run_wins"
    )
    return runs.filter(F.col("run").isNull()).unionByName(joined)


def _remove_whitespace(text: Column) -> Column:
    for character in ASCII_WHITESPACE:
        text = F.replace(text, F.lit(character))
    return text.cast("binary")


def _salt_hot_keys(keyed: DataFrame, run_rows: int) -> DataFrame:
    """Add a ``salt`` to rows with frequent fingerprints. For n rows, each run and merge is limited to about √n."""
    hot_keys = keyed.groupBy("fingerprint").count().filter(F.col("count") > run_rows)
    n_runs = F.ceil(F.least(F.col("count") / run_rows, F.sqrt("count"))).alias("n_runs")
    joined = keyed.join(
        broadcast_if_small(hot_keys.select("fingerprint", n_runs)),
        "fingerprint",
        "left",
    )
    return joined.withColumn("salt", F.pmod(F.xxhash64("row.doc_id"), "n_runs")).drop(
        "n_runs"
    )


def _mark_first_per_content(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Sort by content, preferred row first, and mark a row ``kept`` if its content differs from the previous row's."""
    window = Window.partitionBy(*partition_keys).orderBy(
        "content", F.desc("n_chars"), F.asc_nulls_last("doc_id")
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = df.withColumn(
        "kept", ~F.col("content").eqNullSafe(F.lag("content").over(window))
    )
    return marked.withColumns(
        {
            "keep_id": F.last(
                F.when(F.col("kept"), F.struct("doc_id")), ignorenulls=True
            ).over(running_window)["doc_id"],
            "run_no": F.count_if("kept").over(running_window),
            "group_size": F.sum("group_size").over(
                Window.partitionBy(*partition_keys, "content")
            ),
        }
    )
