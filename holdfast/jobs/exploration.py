"""Diagnosing a raw snapshot before anything is trained on it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import (
    association,
    correlation,
    distributions,
    fairness,
    profiling,
    segments,
)
from holdfast.operators.cleaning import (
    PLAUSIBLE_RANGES,
    add_age_group,
    standardize_categories,
)
from holdfast.operators.repair import repair_customers
from holdfast.plans.tasks import run_concurrently
from holdfast.schema import (
    POST_OUTCOME_COLUMNS,
    ATTRIBUTES,
    ID,
    LABEL,
    MONTH,
    NUMERIC_ATTRIBUTES,
)
from holdfast.sources import folders, sinks
from holdfast.sources.tables import from_records, read_table

KEY_NUMERIC_COLUMNS = (
    "tenure_months",
    "monthly_charges",
    "usage_delta_pct",
    "support_calls_90d",
    "nps_score",
)
KEY_CATEGORICAL_COLUMNS = ("gender", "plan_type", "region")
# Leakage columns are included on purpose: an implausibly strong signal is how they are found.
ALL_NUMERIC_COLUMNS = (*NUMERIC_ATTRIBUTES, *POST_OUTCOME_COLUMNS)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the snapshot's size, structure and headline quality flags in one row."""
    return profiling.summarize_table(_load_snapshot(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each snapshot column's kind, missing values and exact distinct count."""
    return profiling.column_profile(_load_snapshot(spark, data_dir))


def block_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the columns and missing values of each business block, such as billing or support."""
    return profiling.profile_blocks(_load_snapshot(spark, data_dir))


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each month's customers in one cheap pass, with estimated distinct counts and quartiles."""
    return profiling.approx_profile(
        read_table(spark, data_dir, "active_base"), (ID, *ATTRIBUTES), [MONTH]
    )


def readiness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advise for each snapshot column whether training may use it."""
    return profiling.assess_training_readiness(_load_snapshot(spark, data_dir))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure repeated customer ids and conflicting labels before any row is removed."""
    return profiling.summarize_duplicate_keys(_load_snapshot(spark, data_dir))


def age_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impossible, under-age, valid and missing ages."""
    return profiling.count_age_ranges(_load_snapshot(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the count, mean, deviation, extremes and exact quartiles of every numeric attribute."""
    return distributions.describe(_load_snapshot(spark, data_dir), NUMERIC_ATTRIBUTES)


def outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each numeric column's outliers by quartile fences and by z-score."""
    return distributions.count_outliers(
        _load_snapshot(spark, data_dir), ALL_NUMERIC_COLUMNS
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give box-plot numbers of the key attributes, overall and for churners and stayers."""
    return distributions.compute_box_plot_stats(
        _load_snapshot(spark, data_dir),
        ("data_gb_monthly", "days_past_due", *KEY_NUMERIC_COLUMNS),
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count age, valid age and the key attributes in equal-width bins."""
    age = F.col("age")
    snapshot = _load_snapshot(spark, data_dir).withColumn(
        "age_valid", F.when(age.between(*PLAUSIBLE_RANGES["age"]), age)
    )
    return distributions.compute_histograms(
        snapshot, dict.fromkeys(("age", *KEY_NUMERIC_COLUMNS), 40) | {"age_valid": 30}
    )


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smooth density curve for each key attribute."""
    return distributions.estimate_kernel_densities(
        _load_snapshot(spark, data_dir), KEY_NUMERIC_COLUMNS
    )


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the class balance, and the size and churn of each plan, NPS category and default status."""
    return segments.rank_segments(
        _load_snapshot(spark, data_dir),
        ("plan_type", "nps_category", "default_flag", LABEL),
    )


def age_binning_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four ways of banding age by the size and churn rate of their bands."""
    return segments.summarize_age_bands(
        repair_customers(_load_snapshot(spark, data_dir))
    )


def nps_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the net promoter score, and the churn rate of promoters, passives and detractors."""
    return segments.net_promoter_summary(_load_snapshot(spark, data_dir))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric columns by their correlation with churn."""
    return association.label_correlation(
        _load_snapshot(spark, data_dir), ALL_NUMERIC_COLUMNS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every pair of numeric columns and flag the redundant pairs."""
    return correlation.pairwise_correlation(
        _load_snapshot(spark, data_dir), ALL_NUMERIC_COLUMNS
    )


def mann_whitney_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the key numeric attributes differ between churners and stayers."""
    return association.mann_whitney_test(
        _load_snapshot(spark, data_dir), KEY_NUMERIC_COLUMNS
    )


def chi2_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether churn depends on gender, plan and region."""
    return association.chi_squared_test(
        _load_snapshot(spark, data_dir), KEY_CATEGORICAL_COLUMNS
    )


def label_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how observed churn differs between sensitive groups, which any model will inherit."""
    return fairness.count_group_outcomes(
        add_age_group(
            standardize_categories(repair_customers(_load_snapshot(spark, data_dir)))
        )
    )


REPORT_SECTIONS = {
    "quality": (
        table_overview,
        column_profile,
        block_profile,
        duplicate_key_audit,
        age_range_audit,
        outlier_profile,
    ),
    "distribution": (describe_numeric, box_stats, numeric_histograms, density_curves),
    "segments": (churn_by_segment, age_binning_comparison, nps_summary),
    "association": (
        target_correlation,
        correlation_matrix,
        mann_whitney_tests,
        chi2_independence,
    ),
    "readiness": (readiness_report,),
    "parity": (label_parity,),
}


def exploratory_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every diagnosis of the snapshot to one report folder, and list its tables."""
    report = f"{folders.resolve_output_folder(spark, output_dir)}/exploratory_report"
    with folders.publishing(spark, report) as staged:

        def write(section: str, job) -> dict[str, object]:
            table = job(spark, data_dir)
            path = f"{section}/{job.__name__}"
            sinks.write_files(table, f"{staged}/{path}")
            n_rows = sinks.read_back(table, f"{staged}/{path}").count()
            return {
                "section": section,
                "table_name": job.__name__,
                "n_rows": n_rows,
                "path": path,
            }

        work = {
            job.__name__: partial(write, section, job)
            for section, jobs in REPORT_SECTIONS.items()
            for job in jobs
        }
        written = list(run_concurrently(spark, work).values())
        contents = from_records(
            spark,
            written,
            "section string, table_name string, n_rows bigint, path string",
        )
        sinks.write_files(contents, f"{staged}/contents")
    return sinks.read_back(contents, f"{report}/contents")


def _load_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")
