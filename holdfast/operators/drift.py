"""Data drift detection between a model's training baseline and production data.

Both datasets are aggregated once into counts per feature and value. Every test, for every feature and period,
is derived from that table, and the baseline is never replicated per period. Broadcast tables have only one row
per feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions import sqltext
from holdfast.functions.tails import (
    SIGNIFICANCE_LEVEL,
    chi_squared_tail,
    kolmogorov_tail,
)
from holdfast.plans.long_form import numeric_columns, value_counts
from holdfast.plans.ordered import running_totals, range_partition
from holdfast.plans.quantiles import summarize

PSI_STABLE = 0.10
PSI_DRIFTED = 0.20
# Lower bound on proportions, which keeps statistics finite for empty bins and unseen categories.
MIN_PROPORTION = 1e-10

_PSI_BINS = 10
_SORT_COLUMNS = ("value", "category")

# Aggregates per group and feature. Only the baseline CDF changes between consecutive production values, so
# the maximum distance between the two empirical CDFs occurs at a production value or just below one.
_COUNT_AND_DISTANCE_AGGS = {
    "is_numeric": "bool_or(value IS NOT NULL)",
    "n_rows": "sum(seen)",
    "n_baseline": "max(base_total)",
    "n_production": "sum(present)",
    "distance": """max(greatest(
        abs(try_divide(base_through, base_total) - try_divide(present_through, present_total)),
        abs(try_divide(base_before, base_total) - try_divide(present_through - present, present_total))))""",
}


class DriftComparison:
    """Compare each group of production data with a baseline.

    Results have one row per group and feature with values in both datasets. They are derived from one table
    of value counts, where ``base`` is the baseline count and ``seen`` is the count in a production group.
    """

    def __init__(
        self,
        baseline_counts: DataFrame,
        production_counts: DataFrame,
        by: Sequence[str] = (),
    ):
        """Initialize from ``value_counts`` output. The production counts must include missing values."""
        self.by = list(by)
        self._keys = [*by, "feature"]
        combined_counts = baseline_counts.withColumnRenamed("n", "base").unionByName(
            production_counts.withColumnRenamed("n", "seen"), allowMissingColumns=True
        )
        self._counts = range_partition(
            combined_counts.fillna(0, ["base", "seen"]), ["feature"], _SORT_COLUMNS
        )

    @classmethod
    def of(
        cls,
        baseline: DataFrame,
        production: DataFrame,
        features: Sequence[str],
        by: Sequence[str] = (),
    ) -> DriftComparison:
        """Create a comparison over the requested features that exist in both DataFrames."""
        shared = [
            name
            for name in features
            if name in baseline.columns and name in production.columns
        ]
        if numeric_columns(baseline, shared) != numeric_columns(production, shared):
            raise TypeError("a feature is numeric on only one side")
        return cls(
            value_counts(baseline, shared),
            value_counts(production, shared, by, keep_missing=True),
            by,
        )

    def kolmogorov_smirnov(self, alpha: float = SIGNIFICANCE_LEVEL) -> DataFrame:
        """Compute the exact two-sample KS statistic and its asymptotic p-value for each numeric feature."""
        tests = _with_test_results(self._measure(), alpha).filter("is_numeric")
        return tests.select(
            *self._keys,
            "n_baseline",
            "n_production",
            "statistic",
            "p_value",
            "drift_detected",
        )

    def chi_squared(self, alpha: float = SIGNIFICANCE_LEVEL) -> DataFrame:
        """Run a chi-squared goodness-of-fit test against the baseline for each categorical feature.

        The statistic is scaled by the group's total row count, including rows with missing values.
        """
        tests = _with_test_results(self._measure(), alpha).filter("NOT is_numeric")
        return tests.select(
            *self._keys,
            "n_rows",
            "n_categories",
            "statistic",
            "p_value",
            "drift_detected",
        )

    def stability(self) -> DataFrame:
        """Compute the population stability index (PSI) of each feature.

        Categorical features have one bin per value in either dataset. Numeric features have ``n_bins`` bins
        split at the baseline deciles. Values outside the baseline range are not binned, but still count toward
        the denominator of the bin proportions.
        """
        metrics = self._measure(with_deciles=True)
        return metrics.selectExpr(
            *self._keys, "n_bins", "if(is_numeric, decile_psi, category_psi) AS psi"
        )

    def report(self, alpha: float = SIGNIFICANCE_LEVEL) -> DataFrame:
        """Return each feature's test result, plus PSI if numeric. ``alert`` flags a significant test or high PSI."""
        return _with_test_results(self._measure(with_deciles=True), alpha).selectExpr(
            *self._keys,
            "if(is_numeric, 'numeric', 'categorical') AS feature_type",
            "n_baseline",
            "n_production",
            "statistic",
            "p_value",
            "if(is_numeric, decile_psi, NULL) AS psi",
            "drift_detected",
            f"drift_detected OR decile_psi > {sqltext.number(PSI_DRIFTED)} AS alert",
        )

    def group_sizes(self) -> DataFrame:
        """Return ``n_rows`` per production group, which equals the sum of any one feature's value counts."""
        per_feature = (
            self._counts.filter("seen > 0")
            .groupBy(*self._keys)
            .agg(F.sum("seen").alias("n"))
        )
        return per_feature.groupBy(*self.by).agg(F.expr("zeroifnull(max(n)) AS n_rows"))

    def _measure(self, *, with_deciles: bool = False) -> DataFrame:
        """Compute drift metrics per group and feature with values in both datasets. Spark prunes unused metrics.

        The baseline is aggregated as an extra group, and the other groups read its aggregates through a window.
        """
        values, (agg_exprs, metric_exprs) = self._ranked_values(), _category_sql()
        agg_exprs |= _COUNT_AND_DISTANCE_AGGS
        if with_deciles:
            bin_aggs, bin_metrics = _decile_sql()
            values, agg_exprs, metric_exprs = (
                self._with_bins(values),
                agg_exprs | bin_aggs,
                metric_exprs | bin_metrics,
            )
        return (
            values.groupBy("is_baseline", *self._keys)
            .agg(*(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()))
            .selectExpr(
                "*", *(f"{sql} AS {name}" for name, sql in metric_exprs.items())
            )
            .filter("n_baseline > 0 AND n_production > 0")
        )

    def _ranked_values(self) -> DataFrame:
        """Return the value counts with running totals for both the baseline and each row's own group."""
        counts = self._counts.selectExpr(
            "*",
            "base > 0 AS is_baseline",
            "if(value IS NULL AND category IS NULL, 0, seen) AS present",
        )
        with_base_totals = running_totals(counts, ["feature"], _SORT_COLUMNS, ["base"])
        return running_totals(
            with_base_totals, self._keys, _SORT_COLUMNS, ["present"], counted=counts
        ).selectExpr(
            "*",
            "try_divide(base_through - base_before, base_total) AS base_share",
            "try_divide(present, present_total) AS own_share",
            "category IS NOT NULL AND base_through > base_before AS is_listed",
        )

    def _with_bins(self, values: DataFrame) -> DataFrame:
        """Add ``n_bins`` and ``bin_no`` for numeric values. Bins are left-closed; the last includes both edges."""
        baseline = self._counts.filter(
            "base > 0 AND value IS NOT NULL"
        ).withColumnRenamed("base", "n")
        deciles = {f"decile_{i}": 100 * i // _PSI_BINS for i in range(1, _PSI_BINS)}
        edges = summarize(baseline, percentiles=deciles).selectExpr(
            "feature",
            f"array_distinct(array(min_value, {', '.join(deciles)}, max_value)) AS edges",
        )
        bin_sql = " + ".join(
            f"if(value >= get(edges, {i}), 1, 0)" for i in range(1, _PSI_BINS)
        )
        return values.join(F.broadcast(edges), "feature", "left").selectExpr(
            "*",
            "array_size(edges) - 1 AS n_bins",
            f"if(value BETWEEN edges[0] AND element_at(edges, -1), least({bin_sql}, size(edges) - 2), NULL) AS bin_no",
        )


def stability_label(psi: Column) -> Column:
    """Classify a population stability index using the conventional thresholds."""
    return (
        F.when(psi < PSI_STABLE, "stable")
        .when(psi > PSI_DRIFTED, "drifted")
        .otherwise("investigate")
    )


def approx_ks_distance(
    baseline: DataFrame,
    production: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    error: float = 0.01,
) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov distance within ``error`` in one pass, shuffling only quantile sketches.

    Each dataset is approximated by equally weighted points at evenly spaced quantiles. This shifts its CDF by
    at most half a point's weight plus the sketch's rank error, or two fifths of ``error`` in total.
    """
    n_points = round(2 / error)
    accuracy = round(1 / (0.15 * error))
    quantiles_sql = sqltext.double_array_sql(
        (i + 0.5) / n_points for i in range(n_points)
    )

    def build_sketches(df: DataFrame, keys: Sequence[str], side: str) -> DataFrame:
        values = df.selectExpr(
            *keys,
            *(
                f"nanvl(double({name}), double(NULL)) AS {name}"
                for name in map(sqltext.quoted, features)
            ),
        )
        sketches_sql = sqltext.array_sql(
            f"""struct({sqltext.string(name)} AS feature, count({sqltext.quoted(name)}) AS n_{side},
                percentile_approx({sqltext.quoted(name)}, {quantiles_sql}, {accuracy}) AS {side})"""
            for name in features
        )
        grouped = values.groupBy(*keys).agg(F.expr(sketches_sql).alias("sketches"))
        return grouped.selectExpr(*keys, "inline(sketches)").filter(f"n_{side} > 0")

    cdf_steps_sql = """concat(
        transform(baseline, point -> (point AS value, 1 AS step)),
        transform(production, point -> (point AS value, -1 AS step)))"""
    keys = [*by, "feature", "n_baseline", "n_production"]
    return (
        build_sketches(production, by, "production")
        .join(F.broadcast(build_sketches(baseline, [], "baseline")), "feature")
        .selectExpr(*keys, f"inline({cdf_steps_sql})")
        .withColumn(
            "gap", F.sum("step").over(Window.partitionBy(*keys).orderBy("value"))
        )
        .groupBy(*keys)
        .agg((F.max(F.abs("gap")) / n_points).alias("approx_statistic"))
    )


def _with_test_results(metrics: DataFrame, alpha: float) -> DataFrame:
    """Add ``statistic``, ``p_value`` and ``drift_detected``, using KS if numeric and chi-squared otherwise."""
    if not 0 < alpha < 1:
        raise ValueError(
            f"the significance level must lie between 0 and 1, not {alpha}"
        )
    statistics = metrics.selectExpr(
        "*",
        "if(is_numeric, distance, n_rows * misfit) AS statistic",
        "distance * sqrt(double(n_baseline) * n_production / (n_baseline + n_production)) AS scaled_distance",
    )
    p_value = F.when(
        F.col("is_numeric"), kolmogorov_tail(F.col("scaled_distance"))
    ).otherwise(chi_squared_tail(F.col("statistic"), F.col("n_categories") - 1))
    return statistics.withColumn("p_value", p_value).withColumn(
        "drift_detected", F.col("p_value") < alpha
    )


def _category_sql() -> tuple[dict[str, str], dict[str, str]]:
    """Build SQL for per-group category aggregates and the metrics that compare them with the baseline.

    Categories absent from a group have no rows. Their contribution is computed by treating every baseline
    category as absent, then subtracting the terms for the categories that the group does contain.
    """
    agg_exprs = {"n_seen": "count(category)", "n_listed": "count_if(is_listed)"}
    metric_exprs = {
        "n_categories": f"int({_baseline_value_sql('n_listed')} + n_seen - n_listed)"
    }
    for name, build_term in {
        "misfit": _chi_squared_term_sql,
        "category_psi": _psi_sql,
    }.items():
        seen_col = f"{name}_seen"
        absent_col = f"{name}_absent"
        agg_exprs[seen_col] = (
            f"sum(nvl2(category, {build_term('base_share', 'own_share')}, 0D))"
        )
        agg_exprs[absent_col] = (
            f"sum(if(is_listed, {build_term('base_share', '0D')}, 0D))"
        )
        absent_contribution = (
            f"greatest({_baseline_value_sql(absent_col)} - {absent_col}, 0D)"
        )
        metric_exprs[name] = (
            f"{seen_col} + if(n_listed < {_baseline_value_sql('n_listed')}, {absent_contribution}, 0D)"
        )
    return agg_exprs, metric_exprs


def _decile_sql() -> tuple[dict[str, str], dict[str, str]]:
    """Build SQL for per-group bin aggregates and the resulting PSI. Bins empty in both datasets contribute 0."""
    shares = [
        f"try_divide(sum(if(bin_no = {i}, base + present, 0)), sum(base + present))"
        for i in range(_PSI_BINS)
    ]
    terms = f"zip_with({_baseline_value_sql('shares')}, shares, (r, q) -> {_psi_sql('r', 'q')})"
    psi = f"aggregate({terms}, 0D, (total, term) -> total + term)"
    return {"n_bins": "max(n_bins)", "shares": sqltext.array_sql(shares)}, {
        "decile_psi": psi
    }


def _baseline_value_sql(column: str) -> str:
    """Build SQL for the baseline group's value of a column. The window has one row per production group."""
    return f"(max(if(is_baseline, {column}, NULL)) OVER (PARTITION BY feature))"


def _floored_sql(proportion: str) -> str:
    return f"greatest({proportion}, {sqltext.number(MIN_PROPORTION)})"


def _chi_squared_term_sql(expected: str, observed: str) -> str:
    return f"pow({observed} - {_floored_sql(expected)}, 2) / {_floored_sql(expected)}"


def _psi_sql(expected: str, observed: str) -> str:
    expected = _floored_sql(expected)
    observed = _floored_sql(observed)
    return f"({observed} - {expected}) * ln({observed} / {expected})"
