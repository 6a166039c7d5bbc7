"""Rule-based churn scorecards that require no training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import sqltext
from holdfast.functions.numbers import sigmoid


@dataclass(frozen=True)
class Scorecard:
    """A weighted sum of SQL terms, where a total of ``even_odds_at`` gives a churn probability of 0.5.

    Boolean terms evaluate to 1 or 0, numeric terms to their value, and terms with a null input to 0.
    """

    points: dict[str, float]
    even_odds_at: float

    def score(self, customers_df: DataFrame) -> DataFrame:
        """Add ``risk_points`` and ``risk_probability``."""
        weighted_sum_sql = " + ".join(
            f"{sqltext.number(weight)} * zeroifnull(double({term}))"
            for term, weight in self.points.items()
        )
        scored_df = customers_df.withColumn(
            "risk_points", F.round(F.expr(weighted_sum_sql), 6)
        )
        return scored_df.withColumn(
            "risk_probability", sigmoid(F.col("risk_points") - self.even_odds_at)
        )


# Scorecard for the full customer schema.
FULL_SCORECARD = Scorecard(
    {
        "default_flag": 1.8,
        "portability_request_flag": 1.8,
        "nps_detractor_flag": 1.8,
        "plan_type = 'pre'": 1.6,
        "invoice_shock_flag": 1.6,
        "late_payments_6m >= 1": 1.5,
        "avg_signal_quality < 3": 1.2,
        "competitor_offer_contact_flag": 1.2,
        "months_to_contract_end < 2": 1.0,
        "collection_attempts_30d >= 1": 1.0,
        "call_drop_rate > 0.05": 1.0,
        "complaints_30d": 1.0,
        "price_increase_last_3m = 1": 1.0,
        "service_failures_30d >= 1": 0.9,
        "days_since_last_usage > 30": 0.9,
        "plan_type = 'controle'": 0.8,
        "try_divide(monthly_charges, plan_price + 0.000001) > 1.5": 0.8,
        "support_calls_30d >= 3": 0.7,
        "resolution_time_avg > 3": 0.6,
        "first_call_resolution_flag = 0": 0.5,
        "days_since_last_interaction > 90": 0.5,
        "app_login_30d = 0": 0.4,
        "5 - csat_score": 0.24,
        "last_offer_accepted": -0.8,
        "has_loyalty = 1": -0.8,
        "tenure_months > 24": -0.9,
        "nps_promoter_flag": -1.2,
        "retention_offer_accepted": -1.8,
    },
    even_odds_at=3.5,
)

# Scorecard for the narrower schema of the older extracts.
BASIC_SCORECARD = Scorecard(
    {
        "contract = 'mensal'": 1.5,
        "tenure_months < 12": 1.2,
        "usage_delta_pct < -0.15": 1.0,
        "default_flag": 1.3,
        "support_calls_30d >= 3": 0.8,
        "complaints_30d": 1.0,
        "tickets_open_30d >= 2": 0.6,
        "monthly_charges > 100 AND tenure_months < 6": 0.8,
    },
    even_odds_at=3.45,
)
