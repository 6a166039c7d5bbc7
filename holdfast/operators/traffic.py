"""Traffic volume, score distribution and SLO metrics from the scoring service's logs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions import clock
from holdfast.functions.labels import risk_level
from holdfast.operators.profiling import SKETCH_BITS
from holdfast.plans.bounded import broadcast_if_small
from holdfast.plans.lineage import checkpoint_table
from holdfast.plans.quantiles import partition_by_value, summarize


@dataclass(frozen=True)
class SloRule:
    """An SLO for requests matching the SQL ``scope``, evaluated over tumbling windows of ``seconds``.

    The threshold applies to either a latency ``percentile`` or the fraction of requests matching the SQL ``event``.
    """

    name: str
    seconds: int
    scope: str
    limit: float
    percentile: int | None = None
    event: str | None = None
    is_minimum: bool = False


SLO_RULES = (
    SloRule(
        "predict_p99",
        clock.FIVE_MINUTES_SECONDS,
        "endpoint = '/predict'",
        500.0,
        percentile=99,
    ),
    SloRule(
        "predict_p50",
        clock.FIVE_MINUTES_SECONDS,
        "endpoint = '/predict'",
        100.0,
        percentile=50,
    ),
    SloRule(
        "server_errors",
        clock.FIVE_MINUTES_SECONDS,
        "true",
        0.01,
        event="status_code BETWEEN 500 AND 599",
    ),
    SloRule(
        "invalid_input", clock.HOUR_SECONDS, "true", 0.05, event="status_code = 422"
    ),
    SloRule("median_latency", clock.DAY_SECONDS, "true", 50.0, percentile=50),
    SloRule(
        "uptime",
        clock.DAY_SECONDS,
        "endpoint = '/health'",
        0.995,
        event="status_code = 200",
        is_minimum=True,
    ),
)


def deduplicate_predictions(log_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the given columns with one row per logged prediction.

    Rows sharing an id are duplicates, so a distinct over just these columns removes them, partly before the shuffle.
    """
    return log_df.select("prediction_id", *columns).distinct().drop("prediction_id")


def score_summary(log_df: DataFrame) -> DataFrame:
    """Compute counts per risk level and the mean and standard deviation of probability for each model version."""
    risk = risk_level(F.col("probability"))
    return (
        deduplicate_predictions(log_df, "model_version", "probability")
        .groupBy("model_version")
        .agg(
            F.count("*").alias("n_predictions"),
            *(
                F.count_if(risk == level).alias(f"n_{level}")
                for level in ("high", "medium", "low")
            ),
            F.avg("probability").alias("mean_probability"),
            F.stddev_pop("probability").alias("std_probability"),
        )
    )


def approx_daily_traffic(log_df: DataFrame) -> DataFrame:
    """Compute daily prediction counts, approximate distinct customers and approximate latency quantiles.

    The rolling 30-day count merges daily HyperLogLog sketches, so each prediction is read once instead of 30 times.
    """
    customer_hash = F.expr(
        "if(customer_id IS NULL, NULL, xxhash64(customer_id)) AS customer"
    )
    return (
        deduplicate_predictions(
            log_df, clock.utc_day("logged_at").alias("day"), customer_hash, "latency_ms"
        )
        .groupBy("day")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"hll_sketch_agg(customer, {SKETCH_BITS}) AS customers"),
            F.expr(
                "percentile_approx(latency_ms, array(0.5, 0.99), 2000) AS latencies"
            ),
        )
        .selectExpr("*", "explode(sequence(0, 29)) AS days_later")
        .groupBy(F.expr("date_add(day, days_later) AS report_day"))
        .agg(
            F.expr("max(n) FILTER (WHERE days_later = 0) AS n_predictions"),
            F.expr(
                "max(hll_sketch_estimate(customers)) FILTER (WHERE days_later = 0) AS customers_1d"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS customers_30d"),
            F.expr("max(latencies[0]) FILTER (WHERE days_later = 0) AS p50_ms"),
            F.expr("max(latencies[1]) FILTER (WHERE days_later = 0) AS p99_ms"),
        )
        .filter("n_predictions IS NOT NULL")
    )


def find_slo_breaches(
    requests_df: DataFrame, rules: tuple[SloRule, ...] = SLO_RULES
) -> DataFrame:
    """Return every time window in which an SLO rule is breached.

    A single count aggregation evaluates the rate-based rules. It also identifies the windows with enough slow
    requests for their percentile to exceed the threshold, so latencies are sorted only for those windows.
    """
    window_cols = ["rule_name", "window_start"]
    rule_cols = ["alert_limit", "percentile", "is_minimum"]
    in_scope_df = requests_df.select(
        "latency_ms", F.inline(F.array(*map(_evaluate_slo_rule, rules)))
    ).filter("in_scope")
    count_exprs = F.count("*").alias("n_requests"), F.count_if("is_event").alias(
        "n_events"
    )
    counts_df = checkpoint_table(
        in_scope_df.groupBy(*window_cols, *rule_cols).agg(*count_exprs)
    )
    rates_df = counts_df.filter("percentile IS NULL").withColumn(
        "observed", F.expr("n_events / n_requests")
    )

    candidate_windows_df = counts_df.filter(
        "n_requests - n_events <= ((n_requests - 1) * percentile + 99) div 100"
    ).select(*window_cols)
    group_cols = [*window_cols, *rule_cols]
    latency_counts_df = (
        in_scope_df.join(
            broadcast_if_small(candidate_windows_df), window_cols, "left_semi"
        )
        .groupBy(*group_cols, F.col("latency_ms").alias("value"))
        .agg(F.count("*").alias("n"))
    )
    percentiles = {
        f"p{rule.percentile}": rule.percentile
        for rule in rules
        if rule.percentile is not None
    }
    percentile_exprs = [
        F.when(F.col("percentile") == percentile, F.col(name))
        for name, percentile in percentiles.items()
    ]
    quantiles_df = summarize(
        partition_by_value(latency_counts_df, group_cols), group_cols, percentiles
    ).withColumns(
        {
            "n_requests": F.col("n_values"),
            "observed": F.coalesce(*percentile_exprs, F.lit(None)),
        }
    )
    return (
        rates_df.unionByName(quantiles_df, allowMissingColumns=True)
        .filter("if(is_minimum, observed < alert_limit, observed > alert_limit)")
        .select(*window_cols, "n_requests", "observed", "alert_limit")
    )


def _evaluate_slo_rule(rule: SloRule) -> Column:
    """Build a struct evaluating a request against the rule. For latency rules, the event is exceeding the threshold."""
    return F.struct(
        F.lit(rule.name).alias("rule_name"),
        clock.window_start("logged_at", rule.seconds).alias("window_start"),
        F.lit(float(rule.limit)).alias("alert_limit"),
        F.lit(rule.percentile).cast("int").alias("percentile"),
        F.lit(rule.is_minimum).alias("is_minimum"),
        F.expr(rule.scope).alias("in_scope"),
        (F.expr(rule.event) if rule.event else F.col("latency_ms") > rule.limit).alias(
            "is_event"
        ),
    )
