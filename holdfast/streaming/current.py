"""Streaming queries that maintain the latest record per prediction or customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import clock
from holdfast.functions.labels import risk_level
from holdfast.operators.outcomes import match_outcomes, extract_outcome_reports
from holdfast.plans.ordered import first_per_key
from holdfast.schema import ID, MONTH
from holdfast.sources.tables import from_records
from holdfast.streaming.results import REVISION, ResultTable
from holdfast.streaming.runner import AVAILABLE_NOW, Pace


def track_latest_outcomes(
    log: DataFrame,
    submissions: DataFrame,
    output_dir: str,
    config: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each prediction's latest outcome. Reports are buffered in the state store until the prediction arrives."""
    predictions = log.select(
        "prediction_id",
        "logged_at",
        "model_version",
        F.col("prediction").cast("int"),
        "probability",
    )
    matched = match_outcomes(
        predictions,
        config.once_each(
            extract_outcome_reports(submissions), "submission_id", "submitted_at"
        ),
    )
    table = ResultTable(
        log.sparkSession, f"{output_dir}/results", matched.schema, ["prediction_id"]
    )
    config.run(
        matched,
        lambda batch_df, _batch_id: table.upsert(batch_df),
        output_dir,
        "update",
    )
    return table.read()


def track_customer_risk(
    batch_scores: DataFrame,
    month_versions: DataFrame,
    log: DataFrame,
    output_dir: str,
    config: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each customer's latest score, starting from the monthly scores and merging in online predictions.

    ``month_versions`` has a ``version`` per month that changes whenever that month's scores may have changed. Only
    months with an unprocessed version are scored, so a restart on the same input writes nothing.
    """
    spark = log.sparkSession
    processed_months = ResultTable(
        spark, f"{output_dir}/months", month_versions.schema, [MONTH]
    )
    pending_months = [
        row.asDict()
        for row in month_versions.subtract(processed_months.read()).collect()
    ]
    new_scores = batch_scores.filter(
        F.col(MONTH).isin([row[MONTH] for row in pending_months])
    )
    monthly_scores = first_per_key(new_scores, [ID], [F.desc(MONTH)]).select(
        ID,
        clock.utc_midnight(MONTH).alias("as_of"),
        F.lit("batch").alias("origin"),
        "model_version",
        "churn_probability",
        risk_level(F.col("churn_probability")).alias("risk_level"),
        F.lit(0).cast("bigint").alias("n_online"),
    )
    table = ResultTable(
        spark, f"{output_dir}/results", monthly_scores.schema, [ID], merge=latest_score
    )
    if pending_months:
        table.upsert(monthly_scores)
        processed_months.upsert(
            from_records(spark, pending_months, month_versions.schema)
        )

    prediction_cols = ["logged_at", "prediction_id", "model_version", "probability"]
    online_scores = (
        config.once_each(
            log.filter(F.col(ID).isNotNull()).select(ID, *prediction_cols),
            "prediction_id",
            "logged_at",
        )
        .groupBy(ID)
        .agg(
            F.max(F.struct(*prediction_cols)).alias("latest"),
            F.count("*").alias("n_online"),
        )
        .select(
            ID,
            F.col("latest.logged_at").alias("as_of"),
            F.lit("online").alias("origin"),
            "latest.model_version",
            F.col("latest.probability").alias("churn_probability"),
            risk_level(F.col("latest.probability")).alias("risk_level"),
            "n_online",
        )
    )
    config.run(
        online_scores,
        lambda batch_df, _batch_id: table.upsert(batch_df),
        output_dir,
        "update",
    )
    return table.read()


def latest_score(rows: DataFrame) -> DataFrame:
    """Return each customer's latest score by ``as_of``, regardless of write order, preferring online scores on ties."""
    precedence = F.struct("as_of", F.col("origin") == "online", REVISION)
    score = F.struct(
        "as_of", "origin", "model_version", "churn_probability", "risk_level"
    )
    merged = rows.groupBy(ID).agg(
        F.max_by(score, precedence).alias("score"), F.max("n_online").alias("n_online")
    )
    return merged.select(ID, "score.*", "n_online")
