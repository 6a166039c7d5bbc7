import hashlib
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from holdfast.llm import exact_dedup, jobs
from holdfast.llm.exact_dedup import drop_duplicates, mark_duplicates
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_same_rows, read_input, collect_records, get_data_dir

SHARED_PREFIX = generate_text(1, 30)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        f"{SHARED_PREFIX} {suffix}"
        for suffix in ("one", "two", "o n e", "o\tn\ne", "One", "o ne")
    ),
    *["the hot text"] * 40,
    "the  hot  text",
    "the\thot \n text",
]


def reference_exact_dedup(texts: list[str | None]) -> list[dict]:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id))
    return [
        {
            "doc_id": doc_id,
            "keep_id": min(group)[1],
            "group_size": len(group),
            "kept": doc_id == min(group)[1],
            "text_sha256": hashlib.sha256(content.encode()).hexdigest(),
        }
        for content, group in groups.items()
        for _, doc_id in group
    ]


@pytest.mark.parametrize("run_rows", [2, exact_dedup.RUN_ROWS])
def test_duplicate_groups_match_reference_with_and_without_splitting(spark, run_rows):
    assert_same_rows(
        mark_duplicates(create_documents_df(spark, TEXTS), run_rows),
        reference_exact_dedup(TEXTS),
    )


def test_hash_collisions_do_not_cause_false_duplicates(spark, monkeypatch):
    xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: xxhash64(*columns).bitwiseAND(1)
    )
    assert_same_rows(
        mark_duplicates(create_documents_df(spark, TEXTS), run_rows=2),
        reference_exact_dedup(TEXTS),
    )


def test_drop_duplicates_preserves_columns_and_deduplicates_identical_rows(spark):
    docs_df = create_documents_df(
        spark, ["a b", "a b", "a b", "ab", "c", "c", None], [7, 7, 7, 1, None, 9, 4]
    )
    deduplicated_df = drop_duplicates(docs_df, run_rows=2)
    assert deduplicated_df.columns == docs_df.columns
    assert [
        (row["doc_id"], row["text"], row["kept"])
        for row in collect_records(deduplicated_df, "doc_id")
    ] == [
        (4, None, "extra"),
        (7, "a b", "extra"),
        (9, "c", "extra"),
    ]


def test_empty_input_produces_no_groups(spark):
    assert mark_duplicates(create_documents_df(spark, [])).isEmpty()


def test_exact_dedup_job_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.register(
            "documents", read_input(get_data_dir("sf0.01"), "documents")
        )
        expected = connection.sql(jobs.EXACT_DEDUP_SQL).to_arrow_table()
    assert_same_rows(jobs.exact_dedup(spark, get_data_dir("sf0.01")), expected)
