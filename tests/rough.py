"""A deliberately dirty copy of the smallest tables. All data quality issues are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa

from holdfast.sources.tables import SCHEMAS
from tests.support import NAN, add_input_file, read_input, get_data_dir

NON_NULL_COLUMNS = {
    *("row_no", "line_no", "outcome_id", "request_id", "submission_id", "run_id"),
    *("cycle_month", "reported_at", "received_at", "logged_at", "submitted_at"),
    *(
        "file_name",
        "raw_line",
        "log_kind",
        "endpoint",
        "http_method",
        "status_code",
        "latency_ms",
    ),
    *(
        "model_version",
        "model_name",
        "split_name",
        "prediction",
        "experiment_id",
        "run_status",
        "params",
        "metrics",
    ),
}
NON_NULL_COLUMNS_BY_TABLE = {
    "subscribers": {"customer_id", "churn"},
    "active_base": {"customer_id"},
    "cycle_outcomes": {"customer_id"},
    "inference_log": {"prediction_id", "probability"},
    "model_scores": {"customer_id", "churn"},
}
TABLES_WITH_DUPLICATES = (
    "cycle_outcomes",
    "score_requests",
    "inference_log",
    "feedback_submissions",
    "request_log",
    "model_scores",
)


def write_dirty_tables(output_dir: Path) -> None:
    """Write shuffled tables with 10% of optional values nulled and a third of rows skewed to one record or customer."""
    for name in SCHEMAS:
        original = read_input(get_data_dir("sf0.001"), name)
        rows = original.to_pylist()
        if name != "served_models":
            nullable = sorted(
                set(original.column_names)
                - NON_NULL_COLUMNS
                - NON_NULL_COLUMNS_BY_TABLE.get(name, set())
            )
            for row in rows:
                # Seed by row content so that duplicate records stay identical.
                rng = random.Random(repr(row))
                row.update({column: None for column in nullable if rng.random() < 0.1})
        if name in TABLES_WITH_DUPLICATES:
            rows += [rows[3]] * (len(rows) // 2)
        if name in ("subscribers", "active_base"):
            rows += _make_edge_case_customers(rows)
        random.Random(7).shuffle(rows)
        for part in range(3):
            add_input_file(
                output_dir, name, pa.Table.from_pylist(rows[part::3], original.schema)
            )


def _make_edge_case_customers(rows: list[dict]) -> list[dict]:
    overrides = [
        {
            "gender": "\u2003MALE\u00a0",
            "plan_type": " ?? ",
            "payment_method": "\tPIX",
            "region": " ",
            "age": 130,
        },
        {
            "gender": " ",
            "plan_type": "NaN",
            "payment_method": "",
            "region": 'it\'s ${x} \\ "new"',
            "age": -1,
        },
        {
            "monthly_charges": NAN,
            "nps_score": NAN,
            "usage_delta_pct": -0.0,
            "plan_price": 0.0,
            "age": 0,
        },
        {
            "contract_renewal_date": "2025-02-30",
            "loyalty_end_date": "2025-1-5",
            "age": 120,
        },
        {
            "contract_renewal_date": "2025-02-03\n",
            "loyalty_end_date": " 2025-01-05",
            "age": 24,
        },
        {column: None for column in rows[0] if column not in ("cycle_month", "churn")},
    ]
    edge_case_rows = [
        rows[i] | override | {"customer_id": f"odd{i}"}
        for i, override in enumerate(overrides)
    ]
    hot_key_rows = [row | {"customer_id": rows[0]["customer_id"]} for row in rows[::2]]
    return [
        row | {"row_no": 10**6 + i}
        for i, row in enumerate(edge_case_rows + hot_key_rows)
    ]
