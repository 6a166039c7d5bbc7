"""Tests that streaming jobs match batch results despite out-of-order data, failures and replays."""

import time
from datetime import date

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from holdfast.jobs import ingestion, monitoring, streams
from holdfast.sources import folders
from holdfast.sources.tables import read_table
from holdfast.streaming import predictions
from holdfast.streaming.results import ResultTable
from holdfast.streaming.runner import Pace
from tests.plain_models import PlainModel
from tests.support import (
    add_input_file,
    assert_same_rows,
    run_reference_sql,
    parse_utc,
    collect_by_key,
    read_input,
    get_data_dir,
)

EVENT_TIME_COLUMNS = {
    "inference_log": "logged_at",
    "feedback_submissions": "submitted_at",
    "request_log": "logged_at",
    "score_requests": "received_at",
}


def make_input_batch(table_name: str, batch_index: int) -> pa.Table:
    """Return one of three input batches that arrive out of event-time order.

    Batch 0 samples the middle of the time range and batch 1 covers its end, after a gap. Batch 2 holds
    all remaining rows as late data, plus duplicates from batch 0 (except for the request log).
    """
    rows = read_input(get_data_dir("sf0.001"), table_name).sort_by(
        EVENT_TIME_COLUMNS[table_name]
    )
    quintile_size = rows.num_rows // 5
    middle_indices = list(range(quintile_size, 3 * quintile_size, 2))
    end_indices = list(range(4 * quintile_size, rows.num_rows))
    late_indices = sorted(
        set(range(rows.num_rows)) - {*middle_indices, *end_indices}
    ) + ([] if table_name == "request_log" else middle_indices[:20])
    return rows.take([middle_indices, end_indices, late_indices][batch_index])


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a generator function that runs a job after each input batch and yields its result.

    On the second batch, a failure is injected right after the job publishes output, and the job is rerun.
    """
    for name in ("subscribers", "active_base", "served_models"):
        add_input_file(tmp_path, name, read_input(get_data_dir("sf0.001"), name))
    original_publish = folders.publish

    def publish_and_fail(*args):
        original_publish(*args)
        if spark.streams.active:
            raise OSError("stopped")

    def run_batches(job):
        for batch_index in range(3):
            for name in EVENT_TIME_COLUMNS:
                add_input_file(tmp_path, name, make_input_batch(name, batch_index))
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(folders, "publish", publish_and_fail)
                    job(spark, str(tmp_path), f"{tmp_path}/out")
            yield job(spark, str(tmp_path), f"{tmp_path}/out")

    return run_batches


@pytest.mark.parametrize(
    "job",
    [
        streams.model_health_stream,
        streams.probability_shift_stream,
        streams.predicted_churn_rate_stream,
        streams.prediction_counts_stream,
        streams.latency_quantiles_stream,
        streams.prediction_outcomes,
        streams.customer_risk_upsert,
        streams.drift_check_stream,
    ],
)
def test_results_match_reference_sql_after_each_batch(deliver, tmp_path, job):
    for result_df in deliver(job):
        assert_same_rows(result_df, run_reference_sql(job.__name__, tmp_path))


def test_feedback_is_logged_or_quarantined_exactly_once(spark, deliver, tmp_path):
    *_, logged_df = deliver(streams.feedback_intake_stream)
    assert_same_rows(
        logged_df.drop("feedback_id"), run_reference_sql("accepted_feedback", tmp_path)
    )
    accepted = collect_by_key(logged_df, "feedback_id")
    rejected = collect_by_key(
        spark.read.parquet(f"{tmp_path}/out/feedback/quarantine"), "submission_id"
    )
    assert len(accepted) + len(rejected) == len(
        read_input(tmp_path, "feedback_submissions")["submission_id"].unique()
    )
    assert all(row["reason"] for row in rejected.values())
    summary_df = monitoring.feedback_summary(
        spark, "", log_path=f"{tmp_path}/out/feedback/log"
    )
    assert summary_df.first()["total_feedback"] == len(accepted)


def test_each_valid_request_is_scored_and_audited_once(spark, deliver, tmp_path):
    *_, scored_df = deliver(streams.score_request_stream)
    assert_same_rows(
        scored_df, streams.score_request_stream(spark, get_data_dir("sf0.001"))
    )
    valid_df = ingestion.validate_requests(spark, str(tmp_path)).filter("is_valid")
    assert (
        collect_by_key(scored_df, "request_id").keys()
        == collect_by_key(valid_df, "request_id").keys()
    )
    audit_df = ingestion.ingest_inference_lines(
        spark, "", log_path=f"{tmp_path}/out/scored_requests/log"
    )
    assert audit_df.filter("logged_at IS NOT NULL").count() == len(
        collect_by_key(scored_df, "prediction_id")
    )


def test_logged_latency_measures_only_scoring_time(spark, tmp_path):
    start_time = time.monotonic()
    streams.score_request_stream(spark, get_data_dir("sf0.001"), str(tmp_path))
    elapsed_ms = 1000 * (time.monotonic() - start_time)
    log_rows = spark.read.json(
        f"{tmp_path}/scored_requests/log/0*", "latency_ms double, queued_ms double"
    ).collect()
    assert log_rows
    assert all(
        0 < latency_ms < elapsed_ms < queued_ms for latency_ms, queued_ms in log_rows
    )


@pytest.mark.parametrize(
    ("job", "name", "most_rows"),
    [
        (streams.model_health_stream, "model_health", 288),
        (streams.probability_shift_stream, "probability_shift", 2 * 288),
        (streams.unknown_input_share_stream, "unknown_inputs", 2),
    ],
)
def test_late_row_rewrites_only_affected_windows(spark, tmp_path, job, name, most_rows):
    inference_log = read_input(get_data_dir("sf0.001"), "inference_log").sort_by(
        "logged_at"
    )
    for rows in (
        inference_log,
        [inference_log.to_pylist()[100] | {"prediction_id": "late"}],
    ):
        add_input_file(tmp_path, "inference_log", rows)
        result_df = job(spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(result_df, run_reference_sql(job.__name__, tmp_path))
    assert (
        0
        < spark.read.parquet(
            f"{tmp_path}/out/{name}/results/0000000002-changes"
        ).count()
        <= most_rows
    )


def test_restart_scores_only_new_months(spark, tmp_path):
    for name in ("active_base", "served_models", "inference_log"):
        add_input_file(tmp_path, name, read_input(get_data_dir("sf0.001"), name))

    def run_and_count_stored_rows() -> int:
        assert_same_rows(
            streams.customer_risk_upsert(spark, str(tmp_path), f"{tmp_path}/out"),
            run_reference_sql("customer_risk_upsert", tmp_path),
        )
        return spark.read.parquet(f"{tmp_path}/out/customer_risk/results/0*").count()

    initial_count = run_and_count_stored_rows()
    assert run_and_count_stored_rows() == initial_count
    add_input_file(
        tmp_path,
        "active_base",
        [{"row_no": -1, "cycle_month": date(2025, 7, 1), "customer_id": "new"}],
    )
    assert run_and_count_stored_rows() == initial_count + 1


def test_requests_are_cleaned_before_scoring(spark, tmp_path):
    add_input_file(
        tmp_path, "served_models", read_input(get_data_dir("sf0.001"), "served_models")
    )
    payload = '{"age": "10.5", "gender": " MALE", "has_tv": true, "region": "", "tenure_months": 2.5}'
    add_input_file(
        tmp_path,
        "score_requests",
        [
            {
                "request_id": 1,
                "received_at": parse_utc("2025-01-01 00:00:00.000001"),
                "payload": payload,
            }
        ],
    )
    cleaned = {
        "age": 18,
        "age_group": "<25",
        "gender": "male",
        "has_tv": 1,
        "tenure_months": 2.5,
    }
    reference = PlainModel.served("linear_v2")
    expected = reference.probability(
        reference.encode(
            cleaned | {"plan_type": "unknown", "payment_method": "unknown"}
        )
    )
    row = collect_by_key(
        streams.score_request_stream(spark, str(tmp_path)), "request_id"
    )[1]
    assert (row["churn_probability"], row["received_at"].microsecond) == (
        round(expected, 4),
        1,
    )


def test_drops_only_events_older_than_watermark(spark, tmp_path):
    def process_events(*events):
        rows = [
            {
                "prediction_id": prediction_id,
                "logged_at": parse_utc(event_time),
                "prediction": 1,
                "probability": 0.5,
            }
            for prediction_id, event_time in events
        ]
        add_input_file(tmp_path, "inference_log", rows)
        histogram_df = streams.probability_histogram_stream(
            spark, str(tmp_path), str(tmp_path), Pace(horizon="1 hour")
        )
        return {
            start.hour: row["n_predictions"]
            for start, row in collect_by_key(histogram_df, "window_start").items()
        }

    assert process_events(("a", "2025-01-01 03:00"), ("b", "2025-01-01 12:00")) == {
        3: 1,
        12: 1,
    }
    duplicate = ("b", "2025-01-01 12:00")
    too_late = ("c", "2025-01-01 03:01")
    within_watermark = ("d", "2025-01-01 11:30")
    assert process_events(duplicate, too_late, within_watermark) == {3: 1, 11: 1, 12: 1}


@pytest.mark.parametrize(
    "job",
    [
        streams.drift_check_stream,
        streams.prediction_outcomes,
        streams.customer_risk_upsert,
        streams.request_rates_stream,
    ],
)
def test_watermark_has_no_effect_without_late_data(spark, job):
    data_dir = get_data_dir("sf0.001")
    assert_same_rows(
        job(spark, data_dir, pace=Pace(horizon="1 day")),
        run_reference_sql(job.__name__, data_dir),
    )


def test_monitor_supports_batch_input(spark):
    events_df = predictions.extract_prediction_events(
        read_table(spark, get_data_dir("sf0.001"), "inference_log")
    ).distinct()
    assert_same_rows(
        predictions.UNKNOWN_INPUTS.over(events_df),
        run_reference_sql("unknown_input_share_stream", get_data_dir("sf0.001")),
    )


def test_compaction_keeps_latest_row_per_key(spark, table, tmp_path):
    result_table = ResultTable(
        spark, str(tmp_path), StructType.fromDDL("k int, v int"), ["k"], compact_after=2
    )
    expected = {}
    assert result_table.read().count() == 0
    for step in range(5):
        expected |= {step: step, 0: step}
        result_table.upsert(table("k int, v int", {step: step, 0: step}.items()))
        assert dict(result_table.read().collect()) == expected
    assert (
        dict(ResultTable.open(spark, str(tmp_path), ["k"]).read().collect()) == expected
    )
    assert (
        len({path.rpartition("/")[0] for path in result_table.read().inputFiles()}) <= 2
    )
