"""Confusion matrix counts and metrics derived from the ``tn``, ``fp``, ``fn`` and ``tp`` columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.schema import LABEL

# Maps each confusion matrix cell to its (label, prediction) pair.
OUTCOMES = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def count_outcomes() -> list[Column]:
    """Return aggregate expressions that compute the confusion matrix from ``churn`` and ``prediction``."""
    return [
        F.expr(f"count_if({LABEL} = {label} AND prediction = {prediction}) AS {name}")
        for name, (label, prediction) in OUTCOMES.items()
    ]


def sum_outcomes() -> list[Column]:
    """Return aggregate expressions that sum existing confusion matrix counts."""
    return [F.sum(name).alias(name) for name in OUTCOMES]


def row_count() -> Column:
    """Return the total of the four confusion matrix counts."""
    return F.expr("tn + fp + fn + tp")


def accuracy() -> Column:
    """Return the fraction of correct predictions."""
    return F.expr("try_divide(tp + tn, tn + fp + fn + tp)")


def f1() -> Column:
    """Return the F1 score of the churn class, or 0 if it is undefined."""
    return F.expr("zeroifnull(try_divide(2 * tp, 2 * tp + fp + fn))")


@dataclass(frozen=True)
class CampaignEconomics:
    """Value per contacted churner and cost per contact for a retention campaign."""

    value_retained: float = 500.0
    action_cost: float = 50.0

    def gross_value(self) -> Column:
        """Return the value retained from contacted churners (true positives)."""
        return F.col("tp") * float(self.value_retained)

    def total_cost(self) -> Column:
        """Return the cost of contacting all predicted churners."""
        return F.expr("tp + fp") * float(self.action_cost)

    def net_value(self) -> Column:
        """Return the gross value minus the total contact cost."""
        return self.gross_value() - self.total_cost()


DEFAULT_CAMPAIGN_ECONOMICS = CampaignEconomics()
