"""Weekly drift summaries, updated incrementally as predictions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions import clock
from holdfast.operators.cleaning import clean_values
from holdfast.operators.drift import DriftComparison
from holdfast.operators.retraining import summarize_drift
from holdfast.plans.bounded import collect_bounded
from holdfast.plans.long_form import value_counts
from holdfast.schema import LOGGED_FEATURES, WEEK
from holdfast.sources import sinks
from holdfast.streaming.results import ResultTable
from holdfast.streaming.runner import AVAILABLE_NOW, Pace

_MAX_CALENDAR_WEEKS = 53 * 9_999
_DRIFT_RESULT_SCHEMA = """week_start date, n_rows bigint, features_checked int, drift_alerts int, drift_ratio double,
    features_with_drift array<string>, recommendation string"""


def track_weekly_drift(
    baseline: DataFrame,
    inference_log: DataFrame,
    output_dir: str,
    config: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track weekly drift of the logged input features against a cleaned baseline.

    The stream maintains value counts per week, and only the weeks that a micro-batch updates are retested.
    The baseline counts are persisted on the first run, so a restart compares against the same baseline.
    """
    spark = inference_log.sparkSession
    baseline_counts = value_counts(baseline, LOGGED_FEATURES)
    sinks.write_if_absent(baseline_counts, f"{output_dir}/baseline")
    baseline_counts = sinks.read_back(baseline_counts, f"{output_dir}/baseline")

    counts = _count_weekly_values(inference_log, config)
    counts_table = ResultTable(
        spark, f"{output_dir}/counts", counts.schema, counts.drop("n").columns
    )
    result_table = ResultTable(
        spark, f"{output_dir}/results", StructType.fromDDL(_DRIFT_RESULT_SCHEMA), [WEEK]
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        updated_weeks = counts_table.upsert(batch_df).select(WEEK).distinct()
        if weeks := [
            row[WEEK]
            for row in collect_bounded(updated_weeks, _MAX_CALENDAR_WEEKS, "weeks")
        ]:
            comparison = DriftComparison(
                baseline_counts,
                counts_table.read().filter(F.col(WEEK).isin(weeks)),
                [WEEK],
            )
            result_table.upsert(
                summarize_drift(comparison.report(), comparison.group_sizes(), [WEEK])
            )

    config.run(counts, process_batch, output_dir, "update")
    return result_table.read()


def _count_weekly_values(inference_log: DataFrame, config: Pace) -> DataFrame:
    deduplicated = config.once_each(
        inference_log.select("prediction_id", "logged_at", "input_features"),
        "prediction_id",
        "logged_at",
    )
    # The Unix epoch is a Thursday, so a 4-day offset starts the windows on Mondays.
    week_window = F.window("logged_at", "7 days", startTime="4 days")
    features = clean_values(deduplicated.select(week_window, "input_features.*"))
    counts = value_counts(features, LOGGED_FEATURES, ["window"], keep_missing=True)
    return counts.withColumn(WEEK, clock.utc_day("window.start")).drop("window")
