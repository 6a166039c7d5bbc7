import random
import string
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm import components, jobs, setsketch
from holdfast.llm.near_dedup import NearDuplicateDetector
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_rows, read_input, get_data_dir


def reference_near_dedup(texts: dict[int, str | None]) -> list[dict]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    roots = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        n_shared = len(shingles[left_id] & shingles[right_id])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingles[left_id]) + len(shingles[right_id]) - n_shared
        ):
            merged_roots = {roots[left_id], roots[right_id]}
            roots = {
                doc_id: min(merged_roots) if root in merged_roots else root
                for doc_id, root in roots.items()
            }
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": root,
            "kept": doc_id == root,
        }
        for doc_id, root in roots.items()
    ]


def corpus() -> dict[int, str | None]:
    base_text = generate_text(1, 150)
    edit_chain = [generate_text(2, 150)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 3))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *[base_text] * 30,
        *(replace_random_words(base_text, seed, seed % 9) for seed in range(70)),
    ]
    texts += ["Two Words", "two\twords", "two words two", "É a", "é a", "again " * 5]
    # Pair each 304-word text with its first 229 or 228 words, for a Jaccard similarity of exactly 0.75 or just below.
    for letter in string.ascii_lowercase:
        words = [f"{letter}{index}" for index in range(304)]
        texts += [" ".join(words), " ".join(words[: 228 + ord(letter) % 2])]
    return dict(
        zip(random.Random(1).sample(range(-500, 500), len(texts)), texts, strict=True)
    )


def compute_sketches(*sets: np.ndarray) -> np.ndarray:
    set_indices = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    return setsketch.build_sketches(np.concatenate(sets), set_indices, len(sets), 260)


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(1).integers(0, 2**64, 5_000, np.uint64)
    singleton, small, large, empty, full = compute_sketches(
        elements[:1], elements[:40], elements[30:], elements[:0], elements
    )
    assert (setsketch.union(small, large) == full).all()
    assert (setsketch.union(singleton, small) == small).all()
    assert singleton.all() and not empty.any()


def test_joint_estimate_maximises_likelihood_with_lower_variance_than_register_matching():
    rng = np.random.default_rng(2)
    joint_estimates = []
    naive_estimates = []
    for _ in range(200):
        elements = rng.integers(0, 2**64, 1_000, np.uint64)
        sketches = compute_sketches(elements[:980], elements[230:])
        comparison = setsketch.SketchComparison(
            sketches[0], 980, sketches[1:], np.array([770])
        )
        joint_estimates.append(comparison.similarity()[0])
        naive_estimates.append((sketches[0] == sketches[1]).mean())
        assert (
            comparison.log_likelihood(joint_estimates[-1])
            >= comparison.log_likelihood(np.linspace(0.5, 0.785, 99)).max() - 1e-9
        )
        assert comparison.evidence_below(0.75) < NearDuplicateDetector.evidence
    assert np.mean(joint_estimates) == pytest.approx(0.75, abs=0.005)
    assert np.std(joint_estimates) < 0.7 * np.std(naive_estimates)


def test_connected_components_on_shuffled_path_and_star_graphs(table):
    path = random.Random(4).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:], strict=False)]
    edges += [(999, leaf) for leaf in range(500, 600)]
    actual = dict(
        components.connected_components(
            table("doc_id long, root long", edges)
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


@pytest.mark.parametrize("block_docs", [NearDuplicateDetector.block_docs, 8])
def test_components_match_all_pairs_reference(spark, block_docs):
    texts = corpus()
    marked_df = NearDuplicateDetector(block_docs=block_docs).mark(
        create_documents_df(spark, list(texts.values()), list(texts))
    )
    assert_same_rows(marked_df, reference_near_dedup(texts))


def test_documents_sharing_only_boilerplate_are_not_compared_across_blocks(
    spark, monkeypatch
):
    texts = [
        f"{generate_text(1, 100)} {generate_text(seed, 25)}" for seed in range(2, 150)
    ]
    texts += [replace_random_words(text, 1, 1) for text in texts[:3]]
    compared_ids = set()
    original_fn = components._stray_tiles

    def record_compared_ids(members_df, block_weight):
        compared_ids.update(row["doc_id"] for row in members_df.collect())
        return original_fn(members_df, block_weight)

    monkeypatch.setattr(components, "_stray_tiles", record_compared_ids)
    monkeypatch.setattr(components, "_FEW_STRAY_BLOCKS", 0)
    assert_same_rows(
        NearDuplicateDetector(block_docs=16).mark(create_documents_df(spark, texts)),
        reference_near_dedup(dict(enumerate(texts))),
    )
    assert compared_ids <= {0, 1, 2, 148, 149, 150}


def test_drop_preserves_columns_identical_rows_and_null_ids(spark):
    text = generate_text(1, 100)
    docs_df = create_documents_df(
        spark,
        [text, text, replace_random_words(text, 1, 1), text, None, None],
        [1, 1, 2, None, 3, 4],
    )
    deduplicated_df = NearDuplicateDetector().drop(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [
        row["doc_id"]
        for row in deduplicated_df.orderBy(F.asc_nulls_last("doc_id")).collect()
    ] == [1, 1, 3, 4, None]


def test_empty_input_produces_no_components(spark):
    assert NearDuplicateDetector().mark(create_documents_df(spark, [])).isEmpty()


def test_near_dedup_job_matches_reference(spark):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_input(get_data_dir("sf0.001"), "documents").to_pylist()
    }
    assert_same_rows(
        jobs.near_dedup(spark, get_data_dir("sf0.001")), reference_near_dedup(texts)
    )
