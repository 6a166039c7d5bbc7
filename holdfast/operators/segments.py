"""Customer counts and churn rates by segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import sqltext
from holdfast.functions.labels import age_group, nps_segment
from holdfast.functions.numbers import first_match, percent
from holdfast.plans.long_form import unpivot_features, value_counts
from holdfast.plans.ordered import running_totals, range_partition
from holdfast.plans.quantiles import QUARTILES, partition_by_value, summarize
from holdfast.schema import LABEL


def segment_churn(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and ``churn_rate`` per ``dimension`` and ``segment`` in a single scan.

    A row with a missing value is excluded from that dimension only.
    """
    string_df = df.selectExpr(
        f"{LABEL} AS _label",
        *(f"string({name}) AS {name}" for name in map(sqltext.quoted, dimensions)),
    )
    return (
        unpivot_features(string_df, dimensions, ["_label"])
        .groupBy(
            F.col("feature").alias("dimension"), F.col("category").alias("segment")
        )
        .agg(F.count("*").alias("n_rows"), F.avg("_label").alias("churn_rate"))
    )


def rank_segments(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Rank each dimension's segments by descending churn rate, reporting row share and churn as percentages."""
    group_cols = ["dimension"]
    order_by = [F.desc("churn_rate"), "segment"]
    segments_df = range_partition(
        segment_churn(df, dimensions), group_cols, order_by
    ).withColumn("segments", F.lit(1))
    return running_totals(
        segments_df, group_cols, order_by, ["n_rows", "segments"]
    ).select(
        "dimension",
        "segment",
        "n_rows",
        percent("n_rows", "n_rows_total").alias("share_pct"),
        (F.col("churn_rate") * 100).alias("churn_pct"),
        F.col("segments_through").cast("int").alias("rank_no"),
    )


def summarize_age_bands(df: DataFrame) -> DataFrame:
    """Compute the customer count, share and churn rate per age band for four binning strategies."""
    age_counts_df = partition_by_value(value_counts(df, ["age"], [LABEL]))
    age = F.col("value")
    quartile = first_match(
        (
            (age <= F.col(name), f"Q{number}")
            for number, name in enumerate(QUARTILES, 1)
        ),
        "Q4",
    )
    right_closed_decade = F.format_string(
        "%ds", F.greatest(F.ceil(age / 10) - 1, F.lit(1)) * 10
    )
    bands_by_strategy = F.create_map(
        *(F.lit("decade"), F.format_string("%ds", F.floor(age / 10) * 10)),
        *(
            F.lit("closed_decades"),
            F.when(age > 80, "80+").otherwise(right_closed_decade),
        ),
        *(F.lit("fairness"), age_group(age)),
        *(F.lit("quartiles"), quartile),
    )
    return (
        age_counts_df.join(F.broadcast(summarize(age_counts_df)), "feature")
        .select(
            "n",
            "n_values",
            LABEL,
            F.explode(bands_by_strategy).alias("strategy", "band"),
        )
        .groupBy("strategy", "band")
        .agg(
            F.expr("sum(n) AS n_customers"),
            F.expr("sum(n) / max(n_values) AS share"),
            F.expr(f"sum(n * {LABEL}) / sum(n) AS churn_rate"),
        )
    )


def net_promoter_summary(df: DataFrame) -> DataFrame:
    """Compute the row count and churn rate per NPS segment, with the overall net promoter score on every row."""
    segment = F.coalesce(nps_segment(F.col("nps_score")), F.lit("no_score")).alias(
        "nps_segment"
    )
    segments_df = df.groupBy(segment).agg(
        F.count("*").alias("n_rows"), F.avg(LABEL).alias("churn_rate")
    )
    net_promoters = F.expr(
        "sum(n_rows * decode(nps_segment, 'promoter', 1, 'detractor', -1, 0))"
    )
    n_respondents = F.expr("sum(if(nps_segment = 'no_score', 0, n_rows))")
    return segments_df.agg(
        F.collect_list(F.struct("*")).alias("classes"),
        percent(net_promoters, n_respondents).alias("nps"),
    ).select(F.inline("classes"), "nps")
