"""Bins and category labels used as reporting dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.numbers import first_match
from holdfast.functions.text import normalized

UNKNOWN = "unknown"
ALL_SEGMENTS = "ALL"

CHURN_THRESHOLD = 0.5
HIGH_RISK_THRESHOLD = 0.70
MEDIUM_RISK_THRESHOLD = 0.40

# Age group labels, keyed by inclusive upper bound.
AGE_GROUPS = {24: "<25", 34: "25-34", 44: "35-44", 54: "45-54", 120: "55+"}
GENDERS = ("male", "female", "other")
PLANS = ("pre", "controle", "pos", "empresarial")
OTHER_PLAN = "outro"


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability is at or above the churn threshold and 0 if it is below."""
    return (probability >= CHURN_THRESHOLD).cast("int")


def risk_level(probability: Column) -> Column:
    """Map a churn probability to the risk level used to prioritise campaign contacts."""
    return (
        F.when(probability >= HIGH_RISK_THRESHOLD, "high")
        .when(probability >= MEDIUM_RISK_THRESHOLD, "medium")
        .otherwise("low")
    )


def age_group(age: Column) -> Column:
    """Map an age to its group, or to ``unknown`` if it is missing or out of range."""
    return first_match(
        [
            (age < 0, UNKNOWN),
            *((age <= upper, label) for upper, label in AGE_GROUPS.items()),
        ],
        UNKNOWN,
    )


def nps_segment(score: Column) -> Column:
    """Map a score to its NPS segment, or to null if it is missing."""
    return (
        F.when(score < 7, "detractor")
        .when(score < 9, "passive")
        .when(~F.isnan(score) & (score >= 9), "promoter")
    )


def monitored_gender(raw: Column) -> Column:
    """Normalise a raw gender value to a fixed set of categories to keep monitoring state small."""
    return _normalize_category(raw, GENDERS, "other")


def monitored_plan(raw: Column) -> Column:
    """Normalise a raw plan value to a fixed set of categories to keep monitoring state small."""
    return _normalize_category(raw, PLANS, OTHER_PLAN)


def alert_level(is_warning: Column, is_critical: Column) -> Column:
    """Return ``critical``, ``warning`` or ``ok``, or null if the underlying metric is null."""
    return (
        F.when(is_critical, "critical")
        .when(is_warning, "warning")
        .when(~is_warning, "ok")
    )


def _normalize_category(raw: Column, allowed: tuple[str, ...], fallback: str) -> Column:
    label = normalized(raw)
    return (
        F.when(raw.isNull() | (raw == ""), UNKNOWN)
        .when(label.isin(*allowed), label)
        .otherwise(fallback)
    )
