import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from holdfast.llm import jobs
from holdfast.llm.labelled import LabelledSample, SampleLimits
from holdfast.llm.ngrams import SparseFeatures
from holdfast.llm.quality_rules import QualityModel, compute_text_counts
from holdfast.llm.quality_vote import KnnQualityModel
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import (
    collect_by_key,
    read_input,
    collect_records,
    roc_auc,
    get_data_dir,
)

EIGHT_WORDS = "a b c d e f g h"
REPEATED_LINES = "same\nsame\n\n\n \n \nsame\r\nsame"
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1, 300),
    f"{EIGHT_WORDS} x {EIGHT_WORDS}",
    EIGHT_WORDS,
    EIGHT_WORDS,
    REPEATED_LINES,
    "<#*$%&|>",
]
LABELS_SCHEMA = "doc_id long, quality int"


def by_counting(text: str) -> dict:
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_indices = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
    }


@pytest.fixture(scope="module")
def quality_of() -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"]
        for row in read_input(get_data_dir("sf0.01"), "labels").to_pylist()
    }


@pytest.fixture(scope="module")
def corpus(spark):
    return jobs.read(spark, get_data_dir("sf0.01")), jobs.read(
        spark, get_data_dir("sf0.01"), "labels"
    )


def test_text_counts_match_reference():
    texts = [text or "" for text in TEXTS] + read_input(
        get_data_dir("sf0.001"), "documents"
    )["text"].to_pylist()
    assert pa.table(compute_text_counts(pa.array(texts))).to_pylist() == list(
        map(by_counting, texts)
    )


def test_features_are_independent_of_batching():
    texts = pa.array([text or "" for text in TEXTS])
    batched = np.vstack(list(SparseFeatures.of(texts, 10).dense(10)))
    unbatched = np.vstack(
        [
            next(SparseFeatures.of(texts[index : index + 1], 10).dense(10))
            for index in range(len(texts))
        ]
    )
    assert (batched == unbatched).all()
    assert np.linalg.norm(batched, axis=1) == pytest.approx(
        [0] * 4 + [1] * (len(texts) - 4), abs=1e-5
    )


def test_labelled_sample_is_bounded_and_deduplicated(spark, table):
    docs_df = create_documents_df(
        spark,
        [None, " ", *["copy"] * 50, *(generate_text(seed, 10) for seed in range(30))],
    )
    labels_df = table(
        LABELS_SCHEMA,
        [(doc_id, 1) for doc_id in range(80)]
        + [(2, 1), (80, None), (81, 7), (None, 1)],
    )
    assert len(LabelledSample.draw(docs_df, labels_df, 8, SampleLimits()).labels) == 29
    assert (
        len(LabelledSample.draw(docs_df, labels_df, 8, SampleLimits(rows=5)).labels)
        == 5
    )
    assert (
        10
        <= len(
            LabelledSample.draw(
                docs_df, labels_df, 8, SampleLimits(text_bytes=1_200)
            ).labels
        )
        <= 20
    )


def test_model_is_accurate_and_calibrated_on_held_out_rows(corpus, quality_of):
    docs_df, labels_df = corpus
    predictions = collect_by_key(
        QualityModel.fit(docs_df, labels_df.filter("doc_id % 2 = 0")).judge(docs_df),
        "doc_id",
    )
    held_out = [
        (label, predictions[doc_id])
        for doc_id, label in quality_of.items()
        if doc_id % 2
    ]
    assert np.mean([row["kept"] for label, row in held_out if label]) >= 0.95
    assert np.mean([row["kept"] for label, row in held_out if not label]) <= 0.1
    assert (
        np.mean([(row["probability"] - label) ** 2 for label, row in held_out]) <= 0.03
    )


def test_quality_rules_job_applies_base_rules_and_model(spark):
    rows = collect_records(jobs.quality_rules(spark, get_data_dir("sf0.001")))
    assert len(rows) == 200
    for row in rows:
        assert row["base_failed"] == (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )
    assert {(row["base_failed"], row["kept"]) for row in rows} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_model_falls_back_to_base_rules_without_labels(spark, table):
    docs_df = create_documents_df(
        spark,
        [
            generate_text(1, 20),
            generate_text(1, 20),
            generate_text(2, 19),
            None,
            generate_text(3, 50),
        ],
        [1, 1, 2, 3, None],
    )
    model = QualityModel.fit(docs_df, table(LABELS_SCHEMA, []))
    filtered_df = model.filter(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row["doc_id"] for row in collect_records(filtered_df)) == {
        1: 2,
        None: 1,
    }
    assert model.judge(create_documents_df(spark, [])).isEmpty()


def test_knn_scores_match_brute_force_search(spark, corpus):
    model = KnnQualityModel.fit(*corpus, neighbours=5)
    scores = collect_by_key(model.score(create_documents_df(spark, TEXTS)), "doc_id")
    for doc_id, text in enumerate(TEXTS):
        similarities = model.vectors @ model.embed(pa.array([text or ""]))[0][0]
        neighbours = [
            index
            for index, similarity in enumerate(similarities)
            if similarity > max(sorted(similarities)[-5] - 1e-9, 0)
        ]
        expected = (
            np.average(model.labels[neighbours], weights=similarities[neighbours] ** 8)
            if neighbours
            else 0
        )
        assert scores[doc_id]["score"] == pytest.approx(expected, abs=1e-8)


def test_scores_rank_held_out_rows_without_label_leakage(spark, quality_of, tmp_path):
    scores = collect_by_key(
        jobs.quality_scores(spark, get_data_dir("sf0.01")), "doc_id"
    )
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.3)
    held_out = [
        (label, scores[doc_id]["score"])
        for doc_id, label in quality_of.items()
        if scores[doc_id]["held_out"]
    ]
    assert roc_auc(*zip(*held_out, strict=True)) >= 0.95

    flipped_labels = [
        label ^ scores[doc_id]["held_out"] for doc_id, label in quality_of.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(quality_of), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        read_input(get_data_dir("sf0.01"), "documents"), tmp_path / "documents.parquet"
    )
    assert collect_by_key(jobs.quality_scores(spark, str(tmp_path)), "doc_id") == scores


def test_knn_score_is_neutral_without_labels(spark, table):
    model = KnnQualityModel.fit(
        create_documents_df(spark, []), table(LABELS_SCHEMA, [(1, 1)])
    )
    scores_df = model.score(
        create_documents_df(spark, ["words", "words", None, "more"], [1, 1, 2, None])
    )
    assert scores_df.orderBy(F.asc_nulls_last("doc_id")).collect() == [
        (1, 0.5),
        (1, 0.5),
        (2, 0.0),
        (None, 0.5),
    ]
    assert model.score(create_documents_df(spark, [])).isEmpty()
