"""Corpus jobs, each of which applies one operator to a full table in a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import bpe, chat, packing
from holdfast.llm.exact_dedup import mark_duplicates
from holdfast.llm.near_dedup import NearDuplicateDetector
from holdfast.llm.quality_rules import QualityModel
from holdfast.llm.quality_vote import KnnQualityModel
from holdfast.llm.substring_dedup import remove_duplicate_substrings
from holdfast.llm.surrogates import pseudonymise
from holdfast.llm.token_counts import count_tokens
from holdfast.llm.token_ids import ID_BYTES
from holdfast.llm.vocabularies import resolve_tokenizer_path
from holdfast.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SECRET_SETTING = "spark.holdfast.pii.secret"

# DuckDB SQL equivalent of :func:`exact_dedup`.
EXACT_DEDUP_SQL = r"""
    SELECT doc_id,
           first_value(doc_id) OVER (PARTITION BY content ORDER BY n_code_points DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY content) AS group_size,
           doc_id = keep_id AS kept,
           sha256(content) AS text_sha256
    FROM (SELECT doc_id,
                 length(coalesce(text, '')) AS n_code_points,
                 regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
          FROM documents)
"""

_log = logging.getLogger(__name__)


def read(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``conversations`` table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates, ignoring whitespace, and identify the copy to keep for each document."""
    return mark_duplicates(read(spark, data_dir))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 75% Jaccard similarity on five-word shingles and mark one per cluster as kept."""
    return NearDuplicateDetector().mark(read(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings that appear in earlier documents and return per-document statistics."""
    return remove_duplicate_substrings(read(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate document quality with count-based rules and a model fitted on the labelled documents."""
    docs = read(spark, data_dir)
    return QualityModel.fit(docs, read(spark, data_dir, "labels")).judge(docs)


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document by its nearest labelled neighbours. Labels for 20% of the ids are held out for testing."""
    docs = read(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = KnnQualityModel.fit(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    ).score(docs)
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and credentials in each document with realistic surrogate values."""
    replaced = pseudonymise(
        read(spark, data_dir).select("doc_id", "text"),
        get_surrogate_key(spark),
        "kinds",
    )
    return replaced.withColumn("n_replaced", F.size("kinds").cast("long"))


def chat_windows(
    spark: SparkSession, data_dir: str, tokens: int = chat.TokenBudget.tokens
) -> DataFrame:
    """Format all conversations as training windows with loss masks."""
    return chat.build_windows(
        read(spark, data_dir, "conversations"), chat.TokenBudget(tokens)
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = PIECE_TOKENIZER,
    limit: int = 4_096,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length ``limit``."""
    counts = count_tokens(read(spark, data_dir), resolve_tokenizer_path(tokenizer))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Encode and decode each document, returning digests of both results for comparison with another tokenizer."""
    path = resolve_tokenizer_path(tokenizer)
    return bpe.decode(bpe.encode(read(spark, data_dir), path), path).select(
        "doc_id",
        F.expr(f"length(ids) div {ID_BYTES}").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def best_fit_packing(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = WORD_TOKENIZER,
    capacity: int = packing.CAPACITY,
) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return packing_layout(read(spark, data_dir), tokenizer, capacity)


def packing_layout(
    docs: DataFrame, tokenizer: str = WORD_TOKENIZER, capacity: int = packing.CAPACITY
) -> DataFrame:
    """Return the placement of each piece, with its token ids replaced by their checksum."""
    pieces = packing.tokenize_into_pieces(
        docs, resolve_tokenizer_path(tokenizer), capacity
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the surrogate secret key from the session config.

    Without a key, surrogates are still deterministic but are vulnerable to dictionary attacks.
    """
    key = spark.conf.get(SECRET_SETTING, "")
    if not key:
        _log.warning(
            "%s is not set, so surrogates are drawn with an empty key", SECRET_SETTING
        )
    return key


JOBS = (
    *(quality_rules, quality_scores, exact_dedup, near_dedup, substring_dedup),
    *(pii_surrogates, chat_windows, token_counts, bpe_round_trip, best_fit_packing),
)
