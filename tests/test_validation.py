"""Test input validation against a row-by-row reference implementation. Invalid payloads are synthetic."""

import math
import re

from holdfast.jobs import ingestion
from holdfast.schema import ATTRIBUTES, NUMERIC_ATTRIBUTES, TEXT_ATTRIBUTES
from tests.support import (
    add_input_file,
    assert_same_rows,
    parse_json_object,
    collect_by_key,
    read_input,
    get_data_dir,
)

UNBOUNDED_COLUMN_PATTERN = re.compile(
    "price_increase_last_3m|months_to_.*|installation_delay_days|usage_(delta|trend).*|bill_variation_pct"
)
MAX_VALUES = {
    "age": 120,
    "avg_signal_quality": 5,
    "call_drop_rate": 1,
    "active_days_30d": 30,
    "nps_score": 10,
    "night_usage_pct": 100,
    "marketing_open_rate": 100,
    "csat_score": 5,
}


def get_violated_rule(name, value):
    if value is None or math.isnan(value) or UNBOUNDED_COLUMN_PATTERN.fullmatch(name):
        return None
    if re.fullmatch("is_.*|has_.*|.*_flag", name):
        return None if value in (0, 1) else "not_binary"
    if value < (1 if name == "csat_score" else 0):
        return "below_minimum"
    return "above_maximum" if value > MAX_VALUES.get(name, math.inf) else None


def is_invalid_value(name, value):
    if name in TEXT_ATTRIBUTES:
        return not isinstance(value, str)
    is_number = isinstance(value, int | float) or (
        isinstance(value, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value)
    )
    return not is_number or get_violated_rule(name, float(value))


def test_validate_requests_quarantines_invalid_payloads(spark, tmp_path):
    edge_case_payloads = [
        "{}",
        '{"age": -5, "nps_score": 15, "has_tv": 0.5, "gender": 1, "csat_score": false}',
        '{"age": -5, "age": 30, "AGE": -1, "nps_score": 3, "nps_score": 11, "region": 1, "region": null}',
        '{"age": "88.40", "has_tv": true, "tenure_months": "1e2"}',
        '{"plan_price": " 5", "sms_monthly": "", "has_fixed": -0.0}',
        '{"age": [1], "region": {"uf": "ZZ"}, "notes": {"a": 1, "a": 2}, "\\u0063sat_score": 6}',
        '{"region": {"a": 1, "a": 2}, "age": 121}',
        '{"age": 30} {"age": 31}',
    ]
    requests = read_input(get_data_dir("sf0.01"), "score_requests").to_pylist()
    requests += [
        {"request_id": -i, "payload": payload}
        for i, payload in enumerate(edge_case_payloads, 1)
    ] * 2
    add_input_file(tmp_path, "score_requests", requests)

    expected = {}
    for request in requests:
        parsed_payload = parse_json_object(request["payload"])
        violations = (
            ["payload"]
            if parsed_payload is None
            else sorted(
                k
                for k, v in parsed_payload.items()
                if k in ATTRIBUTES and v is not None and is_invalid_value(k, v)
            )
        )
        expected[request["request_id"]] = {
            "request_id": request["request_id"],
            "is_valid": not violations,
            "violations": violations,
        }

    assert_same_rows(
        ingestion.validate_requests(spark, str(tmp_path), str(tmp_path)),
        list(expected.values()),
    )
    quarantine = collect_by_key(
        spark.read.parquet(f"{tmp_path}/requests_quarantine"), "request_id"
    )
    assert set(quarantine) == {
        key for key, row in expected.items() if not row["is_valid"]
    }
    assert quarantine[-2]["payload"] == edge_case_payloads[1]


def test_validate_active_base_reports_violations_and_keeps_valid_rows(spark, tmp_path):
    rows = read_input(get_data_dir("sf0.01"), "active_base").to_pylist()
    expected = [
        {key: row[key] for key in ("row_no", "cycle_month", "customer_id")}
        | {"attribute": name, "rule_name": rule, "bad_value": float(row[name])}
        for row in rows
        for name in NUMERIC_ATTRIBUTES
        if (rule := get_violated_rule(name, row[name]))
    ]
    assert_same_rows(
        ingestion.validate_active_base(spark, get_data_dir("sf0.01"), str(tmp_path)),
        expected,
    )
    invalid_row_nos = {row["row_no"] for row in expected}
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/active_base_valid"),
        [row for row in rows if row["row_no"] not in invalid_row_nos],
    )


def test_validate_responses_reports_violations_per_field(spark, tmp_path):
    # Synthetic log lines.
    common_fields = '"model_version": "v", "risk_level": ""'
    expected_by_line = {
        '{"probability": "0.25", "prediction": true, "model_version": ""}': (
            0.25,
            1,
            "",
        ),
        '{"response": [1], "probability": 1, "prediction": 0.0, "model_version": "v"}': (
            1.0,
            0,
            "v",
        ),
        f'{{"response": {{"churn_probability": 0.5, "prediction": 1, {common_fields}}}, "probability": 7}}': (
            0.5,
            1,
            "v",
        ),
        f'{{"response": {{"churn_prediction": null, "prediction": 1, {common_fields}}}}}': [
            "prediction",
            "probability",
        ],
        '{"probability": 1.01, "prediction": 0.5, "model_version": 2}': [
            "model_version",
            "prediction",
            "probability",
        ],
        '{"response": {}}': [
            "model_version",
            "prediction",
            "probability",
            "risk_level",
        ],
        '{"probability": 0.5': ["record"],
        "": ["record"],
    }
    lines = [
        {"line_no": i, "log_kind": "inference", "raw_line": line}
        for i, line in enumerate(expected_by_line)
    ]
    add_input_file(
        tmp_path,
        "log_lines",
        [*lines, {"line_no": 99, "log_kind": "feedback", "raw_line": "{}"}],
    )
    valid_row = {
        "prediction_id": "good",
        "model_version": "v",
        "prediction": 1,
        "probability": 0.1,
    }
    add_input_file(
        tmp_path,
        "inference_log",
        [
            valid_row,
            valid_row,
            valid_row | {"prediction_id": "bad", "probability": float("nan")},
        ],
    )

    rows = collect_by_key(
        ingestion.validate_responses(spark, str(tmp_path), f"{tmp_path}/out"),
        "origin",
        "record_id",
    )
    actual = {
        key: (
            (row["probability"], row["prediction"], row["model_version"])
            if row["is_valid"]
            else row["violations"]
        )
        for key, row in rows.items()
    }
    expected = {
        ("archive", str(line_no)): result
        for line_no, result in enumerate(expected_by_line.values())
    }
    assert actual == expected | {
        ("live", "good"): (0.1, 1, "v"),
        ("live", "bad"): ["probability"],
    }
    quarantine = collect_by_key(
        spark.read.parquet(f"{tmp_path}/out/responses_quarantine"), "record_id"
    )
    assert (len(quarantine), quarantine["6"]["content"]) == (6, '{"probability": 0.5')
    assert spark.read.parquet(f"{tmp_path}/out/valid_responses").count() == 4
