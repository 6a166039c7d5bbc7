"""Tests for readers and writers. The malformed lines in this module are synthetic."""

import csv
import itertools
import json

import pytest
from pyspark.errors import PySparkException

from holdfast.jobs import ingestion, monitoring
from holdfast.schema import (
    ACTIVITY_ATTRIBUTES,
    ATTRIBUTES,
    DATE_COLUMNS,
    SNAPSHOT_TYPES,
    TEXT_ATTRIBUTES,
)
from holdfast.sources import extracts, folders, logs, sinks
from holdfast.sources.lines import LINE_SCHEMA, read_lines
from holdfast.sources.tables import read_table
from tests.support import (
    add_input_file,
    assert_same_rows,
    parse_utc,
    parse_json_object,
    collect_by_key,
    read_input,
    collect_records,
    get_data_dir,
)


def test_csv_lines_are_accepted_rejected_or_skipped(table):
    expected_by_line = {
        'a,41.0,-0.5,"x, ""y"""': ("a", 41, -0.5, 'x, "y"'),
        '"b","NA",,none': ("b", None, None, "none"),
        "c,-2147483648,7, padded ": ("c", -(2**31), 7.0, " padded "),
        'd,1,1,"' + '""' * 20_000 + '"': ("d", 1, 1.0, '"' * 20_000),
        "e,2147483648,1,x": "bad n",
        "f,41.5,1,x": "bad n",
        "g, 4,1,x": "bad n",
        "h,1,1e3,x": "bad x",
        'i,1,"1,5",x': "bad x",
        'j,1,1,"open': "bad quoting",
        "k,1,1": "wrong number of fields",
        "l,1,1,x,": "wrong number of fields",
        "null,1,1,x": "no customer_id",
    }
    lines_df = table(
        LINE_SCHEMA,
        [
            (i, "f", line)
            for i, line in enumerate([*expected_by_line, "", "customer_id,n,x,note"])
        ],
    )
    parsed_df = extracts.parse_lines(
        lines_df, {"customer_id": "string", "n": "int", "x": "double", "note": "string"}
    )
    actual = {
        row[0]: tuple(row[1:]) for row in extracts.accepted_records(parsed_df).collect()
    }
    actual |= {
        row["line_no"]: row["reason"]
        for row in extracts.rejected_lines(parsed_df).collect()
    }
    assert actual == dict(enumerate(expected_by_line.values()))


def test_snapshot_dialect_allows_exponents_and_unescaped_quotes(table):
    expected_by_line = {
        'a,1.5E1,5e-05,5" screen \\': ("a", 15, 5e-05, '5" screen \\'),
        "b,15e-1,1,x": "bad n",
        "c,1e10,1,x": "bad n",
        "d,1,1e999,x": "bad x",
        'e,1,1,"early"close': "bad quoting",
    }
    lines_df = table(
        LINE_SCHEMA, [(i, "f", line) for i, line in enumerate(expected_by_line)]
    )
    column_types = {
        "customer_id": "string",
        "n": "int",
        "x": "double",
        "note": "string",
    }
    parsed_df = extracts.parse_lines(
        lines_df, column_types, dialect=extracts.SNAPSHOT_DIALECT
    )
    actual = {
        row["line_no"]: row["reason"] or tuple(row[name] for name in column_types)
        for row in parsed_df.collect()
    }
    assert actual == dict(enumerate(expected_by_line.values()))


def test_every_snapshot_line_is_skipped_rejected_or_parsed(spark, tmp_path):
    lines = {
        row["line_no"]: row["raw_line"]
        for row in read_input(get_data_dir("sf0.01"), "snapshot_extract").to_pylist()
    }
    accepted = collect_by_key(
        ingestion.ingest_snapshot(spark, get_data_dir("sf0.01"), str(tmp_path)),
        "line_no",
    )
    rejected = collect_by_key(
        spark.read.parquet(f"{tmp_path}/subscribers_quarantine"), "line_no"
    )
    skipped = [
        line_no
        for line_no, line in lines.items()
        if line in ("", ",".join(SNAPSHOT_TYPES))
    ]
    assert sorted([*accepted, *rejected, *skipped]) == sorted(lines)
    assert 0 < len(rejected) < len(accepted) / 5
    for line_no, row in accepted.items():
        fields = zip(
            SNAPSHOT_TYPES, next(csv.reader([lines[line_no]], strict=True)), strict=True
        )
        activity = dict(zip(ACTIVITY_ATTRIBUTES, row["activity"], strict=True))
        for name, field in fields:
            value = (row | activity)[name]
            if field in extracts.NULL_TOKENS or name in DATE_COLUMNS:
                assert value is None or value.isoformat() == field
            else:
                assert value == (
                    field if SNAPSHOT_TYPES[name] == "string" else float(field)
                )


def test_inference_log_ingestion_matches_reference_parser(spark, tmp_path):
    edge_cases = [
        '{"input": null, "input_features": {"age": 1}}',
        '{"input": {}, "input_features": {"age": 1}}',
        '{"input": {"age": "41", "gender": 1, "Region": "Sul", "has_tv": true}}',
        '{"input": {"plan_price": 1e2}, "input_features": 5}',
        '{"input_features": {"age": 1, "age": 2.5, "gender": "", "region": " Sul "}, "timestamp": 5}',
        '{"input": "{\\"age\\": 1}"}',
        '{"input": [{"age": 1}]}',
        '{"input": {"age": 1}} trailing',
    ]
    lines = [
        row
        for row in read_input(get_data_dir("sf0.01"), "log_lines").to_pylist()
        if row["log_kind"] == "inference"
    ]
    lines += [
        {"line_no": -i, "log_kind": "inference", "file_name": "odd", "raw_line": line}
        for i, line in enumerate(edge_cases, 1)
    ]
    add_input_file(tmp_path, "log_lines", lines)

    expected, malformed = [], []
    for line in lines:
        record = parse_json_object(line["raw_line"])
        if record is None:
            malformed.append(line["line_no"])
        elif isinstance(
            payload := record.get(
                layout := "input" if "input" in record else "input_features"
            ),
            dict,
        ):
            timestamp = record.get("timestamp")
            row = {
                "line_no": line["line_no"],
                "layout": layout,
                "logged_at": (
                    parse_utc(timestamp) if isinstance(timestamp, str) else None
                ),
            }
            for name in ATTRIBUTES:
                value = payload.get(name)
                if name in TEXT_ATTRIBUTES:
                    row[name] = value if isinstance(value, str) and value else None
                else:
                    row[name] = float(value) if type(value) in (int, float) else None
            expected.append(row)

    ingestion.ingest_inference_lines(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/logged_features"), expected)
    quarantine = collect_by_key(
        spark.read.parquet(f"{tmp_path}/out/logged_features_quarantine"), "line_no"
    )
    assert sorted(quarantine) == sorted(malformed)


def test_feedback_parsing_respects_json_types(table):
    payloads = [
        {"feedback_type": "", "rating": "5", "actual_churn": "yes"},
        {"feedback_type": 3, "rating": 4.5, "actual_churn": None},
    ]
    lines_df = table(
        LINE_SCHEMA,
        [(1, "f", line) for line in [*map(json.dumps, payloads), '{"rating": 1']],
    )
    assert [tuple(row) for row in logs.parse_feedback_records(lines_df).collect()] == [
        ("", True, None),
        ("unknown", False, 4.5),
    ]


def test_missing_feedback_log_returns_empty_summary(spark, tmp_path):
    assert monitoring.feedback_summary(spark, str(tmp_path)).count() == 0
    assert (
        monitoring.feedback_summary(
            spark, str(tmp_path), log_path=f"{tmp_path}/none/*.jsonl"
        ).count()
        == 0
    )


def test_lines_are_numbered_in_file_order_across_input_splits(
    spark, settings, tmp_path
):
    lines = [f"line {i}" for i in range(700)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:100]))
    (tmp_path / "b.txt").write_text("\n".join(lines[100:]))
    with settings(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        }
    ):
        actual = collect_records(read_lines(spark, str(tmp_path)), "line_no")
    assert [(row["line_no"], row["raw_line"]) for row in actual] == list(
        enumerate(lines, 1)
    )


def test_snapshot_round_trips_through_csv(spark, tmp_path):
    original_df = (
        read_table(spark, get_data_dir("sf0.001"), "subscribers")
        .orderBy("row_no")
        .drop("row_no")
    )
    original_df = original_df.replace(list(extracts.NULL_TOKENS), None).replace(
        float("nan"), None
    )
    sinks.write_files(original_df, f"{tmp_path}/subscribers.csv", "csv")
    ingestion.ingest_snapshot(
        spark, "", str(tmp_path), csv_path=f"{tmp_path}/subscribers.csv"
    )
    loaded_df = read_table(spark, str(tmp_path), "subscribers")
    assert (
        loaded_df.orderBy("row_no").select(*SNAPSHOT_TYPES).collect()
        == original_df.collect()
    )


def test_failed_write_preserves_existing_table(spark, tmp_path):
    path = f"{tmp_path}/table"
    sinks.write_table(spark.range(3), path)
    with pytest.raises(PySparkException):
        sinks.write_table(spark.range(9).filter("assert_true(id < 8) IS NULL"), path)
    assert spark.read.parquet(path).count() == 3
    assert sinks.write_table(spark.range(5), path).count() == 5
    (backup_dir,) = (tmp_path / "_earlier" / "table").iterdir()
    assert spark.read.parquet(str(backup_dir)).count() == 3


def test_partitions_are_overwritten_or_preserved_independently(table, tmp_path):
    def write(rows, **options):
        return dict(
            sinks.write_partitions(
                table("k string, v int", rows), str(tmp_path), "k", **options
            ).collect()
        )

    assert write([("007", 1), ("b", 1)]) == {"007": 1, "b": 1}
    assert write([("b", 2)]) == {"007": 1, "b": 2}
    assert write([("b", 3), ("c", 3)], replace=False) == {"007": 1, "b": 2, "c": 3}


@pytest.mark.parametrize("by_partition", [True, False])
def test_overwrite_interrupted_at_any_step_loses_no_data(
    spark, table, tmp_path, monkeypatch, by_partition
):
    def write(path: str, months: str, version: int) -> None:
        df = table(
            "month string, version int", [(month, version) for month in months * 2]
        )
        if by_partition:
            sinks.write_partitions(df, path, "month")
        else:
            sinks.write_table(df, path, partition_by=["month"])

    original_rename = folders._rename
    overwritten_months = "ab" if by_partition else "abc"
    observed_versions = []
    for failure_step in range(6 if by_partition else 3):
        path, step_counter = f"{tmp_path}/{failure_step}", itertools.count()

        def rename_or_fail(*args, step_counter=step_counter, failure_step=failure_step):
            if next(step_counter) == failure_step:
                raise OSError("stopped")
            original_rename(*args)

        write(path, "abc", 1)
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(folders, "_rename", rename_or_fail)
            write(path, overwritten_months, 2)
        rows = collect_records(sinks.read_committed(spark, path), "month")
        assert "".join(row["month"] for row in rows) == "aabbcc"
        observed_versions.append("".join(str(row["version"]) for row in rows))

        write(path, "c" if by_partition else "abc", 3)
        versions = "".join(
            str(row["version"])
            for row in collect_records(spark.read.parquet(path), "month")
        )
        assert versions == (
            observed_versions[-1][:4] + "33" if by_partition else "333333"
        )
    assert observed_versions == (
        ["111111", *["221111"] * 3, *["222211"] * 2]
        if by_partition
        else ["111111", "222222", "222222"]
    )


def test_uses_configured_shared_folder(spark, settings, tmp_path):
    allow_runtime_conf = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(allow_runtime_conf | {folders.SHARED_FOLDER_SETTING: str(tmp_path)}):
        assert folders.new_temp_path(spark).startswith(f"file:{tmp_path}/")
        assert spark.sparkContext.getCheckpointDir().startswith(f"file:{tmp_path}/")


def test_cluster_requires_shared_folder_setting(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda _conf, _name, default: default)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match=folders.SHARED_FOLDER_SETTING):
        folders.get_shared_folder(spark)
