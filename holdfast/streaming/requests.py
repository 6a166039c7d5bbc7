"""Monitors for the scoring service's HTTP requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.buckets import LATENCY_BUCKETS
from holdfast.functions.labels import ALL_SEGMENTS
from holdfast.streaming.monitor import PANE, Monitor, aggregate_by_pane, pane_start

LATENCY_PERCENTILES = (50, 95, 99)


def _count_requests(requests: DataFrame) -> DataFrame:
    segments_sql = f"""stack(4,
        'overall', '{ALL_SEGMENTS}',
        'status', string(status_code),
        'error_class', if(status_code BETWEEN 400 AND 599, concat(status_code div 100, 'xx'), NULL),
        'route', concat(http_method, ' ', endpoint)
    ) AS (dimension, segment)"""
    segmented_df = requests.selectExpr("logged_at", segments_sql).filter(
        "segment IS NOT NULL"
    )
    return aggregate_by_pane(
        segmented_df, F.count("*").alias("n_requests"), labels=("dimension", "segment")
    )


def _compute_request_rates(panes: DataFrame) -> DataFrame:
    per_second = (F.col("n_requests") / PANE).alias("per_second")
    return panes.select(
        pane_start().alias("window_start"),
        "dimension",
        "segment",
        "n_requests",
        per_second,
    )


def _count_latencies(requests: DataFrame) -> DataFrame:
    return aggregate_by_pane(
        requests,
        *LATENCY_BUCKETS.counts(),
        F.avg("latency_ms").alias("mean_ms"),
        labels=("endpoint",),
    )


def _compute_latency_quantiles(panes: DataFrame) -> DataFrame:
    return panes.select(
        pane_start().alias("window_start"),
        "endpoint",
        F.col(LATENCY_BUCKETS.names[-1]).alias("n_requests"),
        "mean_ms",
        *(
            LATENCY_BUCKETS.quantile(percentile).alias(f"p{percentile}_ms")
            for percentile in LATENCY_PERCENTILES
        ),
    )


REQUEST_RATES = Monitor(
    _count_requests, _compute_request_rates, ("window_start", "dimension", "segment")
)
LATENCY = Monitor(
    _count_latencies, _compute_latency_quantiles, ("window_start", "endpoint")
)
