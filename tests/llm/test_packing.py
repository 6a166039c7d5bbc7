import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from holdfast.llm import bins, jobs, packing
from holdfast.llm.token_ids import packed
from holdfast.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df
from tests.support import read_input, collect_records, get_data_dir

PIECES_SCHEMA = "doc_id long, piece int, length long, offset string"


def compute_min_bins(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    candidates = {
        (*loads[:index], *loads[index + 1 :], load + lengths[0])
        for index, load in enumerate([*loads, 0])
    }
    return min(
        compute_min_bins(lengths[1:], capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


def validate_sequences(rows: list[dict], capacity: int) -> dict[int, list[dict]]:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sum(
            piece["length"] for piece in sequences[row["sequence_id"]]
        )
        assert row["offset"] + row["length"] <= capacity
        sequences[row["sequence_id"]].append(row)
    return sequences


def test_lower_bound_never_exceeds_optimum_and_is_usually_tight():
    rng, n_tight = random.Random(1), 0
    for _ in range(200):
        capacity = rng.randint(5, 30)
        lengths = np.array([rng.randint(1, capacity) for _ in range(7)])
        optimum = compute_min_bins(sorted(lengths, reverse=True), capacity)
        bound = bins.lower_bound(lengths, capacity)
        assert (
            lengths.sum() / capacity
            <= bound
            <= optimum
            <= bins.best_fit_decreasing(lengths, capacity).max() + 1
        )
        n_tight += bound == optimum
    assert n_tight >= 190
    assert bins.lower_bound(np.full(100, 35), 100) == 50


def test_best_fit_assigns_each_item_to_fullest_feasible_bin():
    lengths = np.random.default_rng(1).integers(1, 101, 300)
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 100), default=None)
        loads.append(
            length if best_load is None else loads.pop(loads.index(best_load)) + length
        )
    assert sorted(
        np.bincount(bins.best_fit_decreasing(lengths, 100), lengths)
    ) == sorted(loads)


def test_exchanges_reduce_sequence_count_and_report_correct_partition_stats(table):
    rng = random.Random(2)
    pieces_df = table(
        PIECES_SCHEMA,
        [(doc_id, 0, rng.randint(18, 55), "extra") for doc_id in range(600)],
    )
    baseline_rows = collect_records(
        packing.pack(pieces_df, 100, partition_pieces=30, max_exchanges=0)
    )
    rows = collect_records(packing.pack(pieces_df, 100, partition_pieces=30), "doc_id")
    assert [row["doc_id"] for row in rows] == list(range(600))
    assert len(validate_sequences(rows, 100)) < len(
        validate_sequences(baseline_rows, 100)
    )
    for partition_id in {row["partition_id"] for row in rows}:
        partition_rows = [row for row in rows if row["partition_id"] == partition_id]
        bound = bins.lower_bound(
            np.array([row["length"] for row in partition_rows]), 100
        )
        partition_stats = {
            (row["partition_sequences"], row["partition_bound"])
            for row in partition_rows
        }
        assert partition_stats == {
            (len(validate_sequences(partition_rows, 100)), bound)
        }


def test_sequences_contain_every_token_exactly_once(spark):
    path = resolve_tokenizer_path(jobs.WORD_TOKENIZER)
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * n_words for n_words in (62, 63, 64, 127)),
        "twice",
        "twice",
        "no id",
    ]
    doc_ids = [*range(len(texts) - 3), 99, 99, None]
    packed_df = packing.pack(
        packing.tokenize_into_pieces(
            create_documents_df(spark, texts, doc_ids), path, 64
        ),
        64,
    )

    expected = []
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in zip(doc_ids, texts, strict=True):
        tokens = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(tokens), 64):
            expected.append(
                (doc_id, start // 64, start, packed(tokens[start : start + 64]))
            )
    rows = collect_records(packed_df)
    actual = [(row["doc_id"], row["piece"], row["start"], row["ids"]) for row in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    expected_sequences = {
        sequence_id: b"".join(row["ids"] for row in pieces)
        for sequence_id, pieces in validate_sequences(rows, 64).items()
    }
    assert {
        row["sequence_id"]: row["ids"]
        for row in collect_records(packing.build_sequences(packed_df))
    } == expected_sequences


def test_packing_accepts_empty_input_and_rejects_invalid_lengths(spark, table):
    assert jobs.packing_layout(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack(
            table(PIECES_SCHEMA, [(1, 0, None, ""), (2, 0, 101, ""), (3, 0, 100, "")]),
            100,
        )


def test_packing_job_has_low_padding_overhead(spark):
    rows = collect_records(jobs.best_fit_packing(spark, get_data_dir("sf0.01")))
    assert (
        len(validate_sequences(rows, 2_048))
        <= 1.01 * sum(row["length"] for row in rows) / 2_048
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_TOKENIZER))
    docs = read_input(get_data_dir("sf0.01"), "documents")
    token_ids = {
        doc["doc_id"]: [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0]
        for doc in docs.to_pylist()
    }
    assert sum(row["length"] for row in rows) == sum(map(len, token_ids.values()))
    for row in rows:
        assert row["ids_crc32"] == zlib.crc32(
            packed(
                token_ids[row["doc_id"]][row["start"] : row["start"] + row["length"]]
            )
        )
