"""Median imputation and outlier capping, using medians and IQR fences fitted on training data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import clamp
from holdfast.operators.distributions import IQR_MULTIPLIER, with_iqr_fences
from holdfast.plans.bounded import collect_bounded
from holdfast.plans.long_form import value_counts
from holdfast.plans.quantiles import (
    percentile_sql,
    with_cumulative_counts,
    partition_by_value,
    value_at_sql,
)

# Columns with long-tailed distributions.
CAPPED_COLUMNS = (
    "monthly_charges",
    "data_gb_monthly",
    "support_calls_90d",
    "days_past_due",
)


@dataclass(frozen=True)
class ColumnCap:
    """A column's imputation value and IQR fences.

    A column with zero IQR has no fences, since capping would make it constant.
    """

    column: str
    fill: float = 0.0
    lower_fence: float | None = None
    upper_fence: float | None = None

    def filled(self) -> Column:
        """Return the column with nulls replaced by the fill value."""
        return F.coalesce(F.col(self.column).cast("double"), F.lit(self.fill))

    def capped(self) -> Column:
        """Return the imputed column clamped to its fences."""
        return clamp(self.filled(), self.lower_fence, self.upper_fence)


def fit_caps(
    train_df: DataFrame,
    columns: Sequence[str] = CAPPED_COLUMNS,
    multiplier: float = IQR_MULTIPLIER,
) -> list[ColumnCap]:
    """Compute each column's median and post-imputation IQR fences in a single scan."""
    median = percentile_sql(50)

    def imputed_value_at_sql(position: str) -> str:
        # Imputation inserts a run of medians into the sort order, shifting higher values by the missing count.
        return f"least({value_at_sql(position)}, greatest({median}, {value_at_sql(f'{position} - gaps_total')}))"

    quartiles_df = (
        with_cumulative_counts(
            partition_by_value(value_counts(train_df, columns, keep_missing=True))
        )
        .groupBy("feature")
        .agg(
            F.expr(median).alias("fill"),
            F.expr(
                percentile_sql(25, "present_total + gaps_total", imputed_value_at_sql)
            ).alias("q1"),
            F.expr(
                percentile_sql(75, "present_total + gaps_total", imputed_value_at_sql)
            ).alias("q3"),
        )
    )
    caps = {name: ColumnCap(name) for name in columns}
    for row in collect_bounded(
        with_iqr_fences(quartiles_df.filter("fill IS NOT NULL"), multiplier),
        len(columns),
        "columns",
    ):
        fences = (
            (row["lower_fence"], row["upper_fence"]) if row["q1"] < row["q3"] else ()
        )
        caps[row["feature"]] = ColumnCap(row["feature"], row["fill"], *fences)
    return list(caps.values())


def apply_caps(df: DataFrame, caps: Sequence[ColumnCap]) -> DataFrame:
    """Impute nulls and cap outliers in the columns listed in ``caps``."""
    return df.withColumns({cap.column: cap.capped() for cap in caps})


def summarize_capping(
    df: DataFrame, caps: Sequence[ColumnCap], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Report each column's fences, counts of capped values and mean after capping. Expects uncapped input."""
    summary_structs = (
        F.struct(
            F.lit(cap.column).alias("column_name"),
            F.lit(cap.lower_fence).cast("double").alias("lower_fence"),
            F.lit(cap.upper_fence).cast("double").alias("upper_fence"),
            F.count("*").alias("n_rows"),
            F.count_if(cap.filled() < cap.lower_fence).alias("n_raised"),
            F.count_if(cap.filled() > cap.upper_fence).alias("n_lowered"),
            F.avg(cap.capped()).alias("mean_after"),
        )
        for cap in caps
    )
    return (
        df.groupBy(*group_cols)
        .agg(F.array(*summary_structs).alias("entries"))
        .select(*group_cols, F.inline("entries"))
    )
