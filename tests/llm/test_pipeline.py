import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, replace_random_words
from tests.support import read_input, collect_records, get_data_dir


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    docs, labels = (
        read_input(get_data_dir("sf0.001"), name) for name in ("documents", "labels")
    )
    high_quality_ids = {row["doc_id"] for row in labels.to_pylist() if row["quality"]}
    lines = [
        line
        for row in docs.to_pylist()
        if row["doc_id"] in high_quality_ids
        for line in row["text"].split("\n")[1:-1]
    ]
    base_text = "\n".join(lines[0::40])
    other_text = "\n".join(lines[7::40])
    # Synthetic test cases: spam, an exact duplicate, a near duplicate and an email address.
    synthetic_texts = [
        None,
        "BUY!! NOW!! " * 50,
        base_text,
        base_text.replace(" ", "", 1),
        replace_random_words(base_text, 1, 2),
        f"{other_text} kim@example.com",
    ]
    rows = [
        {"doc_id": 1_000 + index, "text": text}
        for index, text in enumerate(synthetic_texts)
    ]
    pq.write_table(
        pa.concat_tables([docs, pa.Table.from_pylist(rows, docs.schema)]),
        tmp_path / "documents.parquet",
    )
    pq.write_table(labels, tmp_path / "labels.parquet")

    pieces = collect_records(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    )
    stage_outputs = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    ]
    assert [output.column_names for output in stage_outputs] == [docs.column_names] * 4
    rows_by_stage = [
        {row["doc_id"]: row for row in output.to_pylist()} for output in stage_outputs
    ]
    assert [
        sorted(doc_id - 1_000 for doc_id in stage_rows if doc_id >= 1_000)
        for stage_rows in rows_by_stage
    ] == [
        [2, 3, 4, 5],
        [2, 4, 5],
        [2, 5],
        [2, 5],
    ]
    assert len(high_quality_ids & rows_by_stage[0].keys()) >= 0.95 * len(
        high_quality_ids
    )
    assert rows_by_stage[3][1_002]["text"] == base_text
    assert "kim@example.com" not in rows_by_stage[3][1_005]["text"]
    assert all(row["n_chars"] == len(row["text"]) for row in rows_by_stage[3].values())
    assert (
        {row["doc_id"] for row in pieces}
        == rows_by_stage[3].keys()
        == rows_by_stage[2].keys()
    )


@pytest.mark.parametrize("is_empty", [False, True])
@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.PIPELINE_STAGES])
def test_each_stage_handles_edge_cases_and_empty_input(spark, name, is_empty):
    docs_df = create_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, "twice", "twice", "no id"],
        [*range(len(EDGE_CASE_TEXTS)), 99, 99, None],
    )
    docs_df = docs_df.withColumn("n_chars", F.lit(None).cast("long")).filter(
        F.lit(not is_empty)
    )
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, docs_df, get_data_dir("sf0.001")
    )
    assert name == "best_fit_packing" or result_df.columns == docs_df.columns
    # Four of the 19 texts are blank, one row is a duplicate, and none passes the quality filter or needs a second piece.
    n_rows = {"quality_rules": 0, "exact_dedup": 15}.get(name, 19)
    assert len(collect_records(result_df)) == (0 if is_empty else n_rows)
