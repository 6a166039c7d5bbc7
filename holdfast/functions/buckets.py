"""Fixed-bucket histograms. Counts are additive across windows, so streaming quantiles need little state."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions import sqltext


@dataclass(frozen=True)
class Buckets:
    """Histogram buckets defined by inclusive upper bounds, starting at 0 and ending with an overflow bucket."""

    column: str
    edges: tuple[float, ...]

    @property
    def names(self) -> list[str]:
        """Column names of the cumulative counts. The last column holds the total row count."""
        return [f"bucket_{index}" for index in range(len(self.edges) + 1)]

    def counts(self) -> list[Column]:
        """Return aggregate expressions for the cumulative bucket counts."""
        conditions = [
            *(f"{self.column} <= {sqltext.number(edge)}" for edge in self.edges),
            "true",
        ]
        return [
            F.expr(f"count_if({cond}) AS {name}")
            for cond, name in zip(conditions, self.names, strict=True)
        ]

    def quantile(self, pct: int | str, suffix: str = "") -> Column:
        """Estimate a percentile by linear interpolation, using the count columns ending in ``suffix``.

        ``pct`` is an integer or the name of an integer column. The overflow bucket yields its lower bound.
        """
        *counts, total = (f"{name}{suffix}" for name in self.names)
        cases = " ".join(
            f"WHEN 100 * {count} >= {pct} * {total} THEN {sqltext.number(low)} + "
            f"{sqltext.number(high - low)} * try_divide({pct} * {total} - 100 * {prev}, 100 * ({count} - {prev}))"
            for low, high, prev, count in zip(
                (0, *self.edges), self.edges, ("0", *counts), counts, strict=False
            )
        )
        return F.expr(f"CASE {cases} ELSE {sqltext.number(self.edges[-1])} END")


PROBABILITY_BUCKETS = Buckets(
    "probability", tuple(pct / 100 for pct in range(5, 100, 5))
)
LATENCY_BUCKETS = Buckets("latency_ms", (5, 10, 25, 50, 100, 250, 500, 1000, 2500))
