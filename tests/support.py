"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import contextlib
import io
import json
import math
import os
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.jobs.statements import load_statement
from holdfast.sources.tables import SCHEMAS

NAN = float("nan")
# Disable partition coalescing and automatic broadcast joins so that Spark plans small inputs like large ones.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def collect_records(table: DataFrame | pa.Table, *sort_columns: str) -> list[dict]:
    """Collect rows as dicts, sorted by the given columns."""
    rows = (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()
    return sorted(rows, key=lambda row: [row[name] for name in sort_columns])


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that the key is unique."""
    rows = collect_records(df)
    rows_by_key = {
        tuple(row[name] for name in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def parse_json_object(text: str | None) -> dict | None:
    """Parse the text as a single JSON object, or return None if it is anything else."""
    try:
        parsed = json.loads(text)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def roc_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def read_input(data_dir: str | Path, name: str) -> pa.Table:
    """Read an input table with PyArrow, bypassing Spark."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def add_input_file(data_dir: Path, name: str, rows: pa.Table | list[dict]) -> None:
    """Append a Parquet part file to an input table. Columns missing from a row are null."""
    if isinstance(rows, list):
        rows = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        )
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def run_reference_sql(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in a data directory."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return pa.table(conn.sql(load_statement(name)))


def assert_same_rows(
    actual: DataFrame | pa.Table | list[dict],
    expected: DataFrame | pa.Table | list[dict],
) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing floats with a tolerance."""
    left, right = (
        rows if isinstance(rows, list) else collect_records(rows)
        for rows in (actual, expected)
    )
    assert len(left) == len(right)
    if not left:
        return
    assert sorted(left[0]) == sorted(right[0])
    sort_columns = sorted(
        left[0],
        key=lambda name: any(isinstance(row[name], float | list) for row in left),
    )

    def row_key(row: dict) -> list:
        return [(row[name] is None, _sort_key(row[name])) for name in sort_columns]

    for left_row, right_row in zip(
        sorted(left, key=row_key), sorted(right, key=row_key), strict=True
    ):
        if left_row != right_row:
            diffs = {
                name: (left_row[name], right_row[name])
                for name in left_row
                if not _is_close(left_row[name], right_row[name])
            }
            assert not diffs, f"{diffs} in {list(left_row.values())[:4]}"


def _sort_key(value: object) -> object:
    if isinstance(value, float):
        return round(value, 7)
    return repr(value) if isinstance(value, list | dict) else value


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, list) and isinstance(theirs, list):
        return len(ours) == len(theirs) and all(map(_is_close, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=2e-9) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs
