"""Preprocess raw documents and pack them into training sequences: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last preserve the
``documents`` schema. Intermediate results are written to Parquet to truncate lineage between stages.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import jobs
from holdfast.llm.exact_dedup import drop_duplicates
from holdfast.llm.near_dedup import NearDuplicateDetector
from holdfast.llm.quality_rules import QualityModel
from holdfast.llm.surrogates import pseudonymise
from holdfast.session import build_session
from holdfast.sources import folders, sinks


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using the base quality rules and a model fitted on the labelled documents in ``sf_dir``."""
    return QualityModel.fit(
        jobs.read(spark, sf_dir), jobs.read(spark, sf_dir, "labels")
    ).filter(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates."""
    return NearDuplicateDetector().drop(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with surrogate values, and recompute ``n_chars`` if present."""
    masked_df = pseudonymise(docs, jobs.get_surrogate_key(spark))
    return (
        masked_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return jobs.packing_layout(docs)


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to ``output_dir/<stage name>``."""
    output_root = folders.resolve_output_folder(spark, output_dir)
    docs = jobs.read(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = sinks.write_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="the folder that gets one table per stage")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir).show()
