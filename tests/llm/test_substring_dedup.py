import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from holdfast.llm import fragments, jobs, substring_dedup
from holdfast.llm.hashing import GOLDEN_RATIO_64
from holdfast.llm.substring_dedup import remove_duplicate_substrings
from holdfast.llm.suffixes import find_equal_runs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_rows, read_input, collect_records, get_data_dir


def reference_substring_dedup(
    texts: dict[int, str | None], window: int = 50
) -> list[dict]:
    seen, rows = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + window] for start in range(len(data) - window + 1)
        ]
        removed_mask = np.zeros(len(data), bool)
        for start, substring in enumerate(windows):
            if substring in seen:
                removed_mask[start : start + window] = True
        seen.update(windows)
        boundaries = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [{"start": start, "end": end} for start, end in boundaries]
        retained_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        rows.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(data),
                "n_removed": removed_mask.sum(),
                "spans": spans,
                "kept": retained_bytes,
            }
        )
    return rows


def corpus() -> dict[int, str | None]:
    rng = random.Random(3)
    base_text = generate_text(1, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base_text,
        base_text,
        replace_random_words(base_text, 1, 12),
        "é" * 25,
        "aé" + "é" * 24,
        "ab" * 200,
        "ba" * 26,
    ]
    texts += [f"<{'0123456789' * 6:.{length}}>" for length in (47, 48, 49, 50, 51)]
    texts += [
        f"{generate_text(seed, 12)}{base_text[seed : seed * 7]}{generate_text(-seed, 12)}"
        for seed in range(2, 40)
    ]
    texts += ["".join(rng.choices("ab", [12, 1], k=400)) for _ in range(20)]
    return dict(
        zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts, strict=True)
    )


@pytest.mark.parametrize("base", [GOLDEN_RATIO_64, 1])
def test_suffix_sort_handles_hash_collisions(base):
    # With base 1 all anagrams collide.
    rng = random.Random(5)
    strings = [
        b"h" * 32 + bytes(rng.choices(b"\0ab", k=rng.randint(0, 5))) for _ in range(700)
    ]
    lengths = np.array([len(string) for string in strings])
    order, run_starts = find_equal_runs(
        np.frombuffer(b"".join(strings), np.uint8),
        np.cumsum(lengths) - lengths,
        lengths,
        base,
    )
    assert [strings[index] for index in order] == sorted(strings)
    assert [strings[index] for index in order[run_starts]] == sorted(set(strings))


@pytest.mark.parametrize(
    ("window", "bucket_windows"), [(50, substring_dedup.BUCKET_WINDOWS), (32, 40)]
)
def test_removed_bytes_match_brute_force_search(spark, window, bucket_windows):
    texts = corpus()
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, list(texts.values()), list(texts)),
        window,
        bucket_windows,
    )
    assert collect_records(result_df, "doc_id") == reference_substring_dedup(
        texts, window
    )


def test_texts_exceeding_batch_size_match_reference(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BATCH_BYTES", 300)
    texts = {
        0: generate_text(1, 500),
        1: replace_random_words(generate_text(1, 500), 2, 20),
    }
    assert collect_records(
        remove_duplicate_substrings(create_documents_df(spark, list(texts.values()))),
        "doc_id",
    ) == reference_substring_dedup(texts)


def test_frequent_phrase_does_not_skew_buckets(spark):
    phrase = "the very same phrase, once more"
    docs_df = create_documents_df(
        spark,
        [
            f"{generate_text(seed, 8)} {phrase} {generate_text(900 + seed, 8)}"
            for seed in range(900)
        ],
    )
    texts_df = substring_dedup._select_id_and_bytes(docs_df)
    router = substring_dedup._plan_router(texts_df, 50, 1_000)
    bucket_loads = np.zeros(3 * router.n_buckets)
    for routed in router.route(texts_df.toArrow().to_batches()):
        np.add.at(
            bucket_loads,
            routed.buckets,
            [len(text) - 49 for text in routed.fragments["text"].to_pylist()],
        )
    assert router.crowded
    assert bucket_loads.max() <= 2_000


@pytest.mark.parametrize(
    ("firsts", "forms"),
    [([0], {True}), ([0, 1, 3, 200], {True, False}), (range(300), {False})],
)
def test_packed_fragments_round_trip_for_any_batch_size(firsts, forms):
    doc_ids = pa.array([2**63 - 1, -(2**63), 7])
    texts = pa.array([(generate_text(seed, 400) * 2).encode() for seed in range(3)])
    doc_fragments = next(fragments.split_documents(doc_ids, texts, 50, 1 << 20))
    distinct = fragments.deduplicate(
        fragments.split_by_anchor(doc_fragments, 50, 12)[0]
    )[0]
    sample = distinct.take(random.Random(1).sample(range(len(distinct)), 300))
    packed_batches = fragments.pack_fragments(sample, np.array(firsts))
    assert set(packed_batches["compressed"].to_pylist()) == forms
    assert fragments.unpack_fragments(packed_batches).equals(sample)
    assert fragments.unpack_fragments(packed_batches[-1:]).equals(sample[firsts[-1] :])
    assert not len(fragments.unpack_fragments(packed_batches[:0]))


def test_bucket_spanning_multiple_batches_matches_reference(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "_HELD_BYTES", 200)
    texts = corpus()
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        result = collect_records(
            remove_duplicate_substrings(
                create_documents_df(spark, list(texts.values()), list(texts))
            ),
            "doc_id",
        )
    assert result == reference_substring_dedup(texts)


def test_handles_duplicate_rows_and_null_ids(spark):
    text = generate_text(1, 40)
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, [text] * 5, [1, 1, 2, 2, None])
    )
    rows = (
        result_df.orderBy(F.asc_nulls_last("doc_id"))
        .select("doc_id", "n_removed")
        .collect()
    )
    assert rows == [
        (1, 0),
        (1, 0),
        (2, len(text.encode())),
        (2, len(text.encode())),
        (None, 0),
    ]


@pytest.mark.parametrize("texts", [[], [None, "", "short"]])
def test_removes_nothing_from_empty_input_or_short_texts(spark, texts):
    assert collect_records(
        remove_duplicate_substrings(create_documents_df(spark, texts)), "doc_id"
    ) == reference_substring_dedup(dict(enumerate(texts)))


def test_substring_dedup_job_reports_sizes_and_digests(spark):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_input(get_data_dir("sf0.001"), "documents").to_pylist()
    }
    expected = reference_substring_dedup(texts)
    for row in expected:
        row |= {
            "n_spans": len(row.pop("spans")),
            "kept_sha256": hashlib.sha256(row.pop("kept")).hexdigest(),
        }
    assert_same_rows(jobs.substring_dedup(spark, get_data_dir("sf0.001")), expected)
