"""Jobs that clean, split and encode customer data for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.jobs.inputs import MONTHLY_KEY, cleaned_base, load_cleaned_snapshot
from holdfast.models.experiment import write_splits
from holdfast.operators import capping, matrices, preprocessing, sampling
from holdfast.operators.cleaning import (
    drop_exact_duplicates,
    deduplicate_by_key,
    missing_to_null,
    pack_activity,
)
from holdfast.operators.profiling import fingerprint
from holdfast.operators.repair import repair_audit, repair_customers
from holdfast.plans.lineage import checkpoint_table, stage_as_parquet
from holdfast.schema import ATTRIBUTES, ID, LABEL, MONTH, ROW_ORDER, SPLIT
from holdfast.sources.folders import resolve_output_folder
from holdfast.sources.sinks import write_table, write_tables
from holdfast.sources.tables import read_table

MITIGATION_SAMPLE_SIZE = 15_000
EXPLANATION_SAMPLE_SIZE = 500


def distinct_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshot rows after dropping exact duplicates. Any id that still repeats has conflicting records."""
    return drop_exact_duplicates(
        missing_to_null(read_table(spark, data_dir, "subscribers"))
    ).select(ROW_ORDER, ID, LABEL)


def clean_subscribers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned snapshot used for training, fairness checks and drift baselines."""
    cleaned = load_cleaned_snapshot(spark, data_dir)
    return pack_activity(
        write_table(
            cleaned, f"{resolve_output_folder(spark, output_dir)}/cleaned_subscribers"
        )
    )


def repair_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the snapshot with the stricter policy, which sets invalid values to null instead of clamping them."""
    return pack_activity(repair_customers(read_table(spark, data_dir, "subscribers")))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes made by deduplication and by each rule of the stricter cleaning policy."""
    return repair_audit(read_table(spark, data_dir, "subscribers"))


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a short content hash that versions the snapshot and each monthly table."""
    snapshot_fingerprint = fingerprint(read_table(spark, data_dir, "subscribers"))
    monthly_fingerprints = fingerprint(
        read_table(spark, data_dir, "active_base"), [MONTH]
    )
    return snapshot_fingerprint.selectExpr("'subscribers' AS dataset", "*").unionByName(
        monthly_fingerprints.selectExpr(
            f"concat('active_base/', left(string({MONTH}), 7)) AS dataset",
            *snapshot_fingerprint.columns,
        )
    )


def prepare_training_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a versioned, leakage-free 80/20 train/test split of the cleaned snapshot."""
    splits, _ = write_splits(
        read_table(spark, data_dir, "subscribers"),
        resolve_output_folder(spark, output_dir),
    )
    return pack_activity(
        splits.select(ID, *ATTRIBUTES, "age_group", LABEL, SPLIT, "dataset_version")
    )


def fixed_size_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag membership in three independent fixed-size samples: fairness mitigation, validation and explanation."""
    samples = {
        "in_stratified": sampling.stratified_sample(MITIGATION_SAMPLE_SIZE),
        "in_validation": sampling.simple_sample(lambda n: n // 10),
        "in_explanation": sampling.simple_sample(
            lambda n: min(n, EXPLANATION_SAMPLE_SIZE)
        ),
    }
    return sampling.assign_splits(_load_labels(spark, data_dir), samples).withColumns(
        {name: F.col(name) == 0 for name in samples}
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five stratified folds."""
    return sampling.assign_splits(
        _load_labels(spark, data_dir), {"fold_no": sampling.kfold_split()}
    )


def fit_preprocessing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write the imputation values, scaling parameters and categories used to encode features."""
    encoding = preprocessing.fit_inputs(load_cleaned_snapshot(spark, data_dir))
    return write_table(encoding, f"{resolve_output_folder(spark, output_dir)}/encoding")


def encode_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an encoding on the snapshot only, apply it to the monthly customers, and write the encoding and result."""
    output_path = resolve_output_folder(spark, output_dir)
    encoding = fit_preprocessing(spark, data_dir, output_path)
    encoded = preprocessing.encode(cleaned_base(spark, data_dir), encoding, MONTHLY_KEY)
    return write_table(encoded, f"{output_path}/encoded_base")


def iqr_capping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the snapshot and monthly customers capped at the snapshot's IQR bounds, and return a capping summary."""
    output_path = resolve_output_folder(spark, output_dir)
    train = repair_customers(read_table(spark, data_dir, "subscribers"))
    production = cleaned_base(spark, data_dir)
    caps = capping.fit_caps(train)
    write_tables(
        output_path,
        capped_train=capping.apply_caps(train, caps),
        capped_production=capping.apply_caps(production, caps),
    )
    train_summary = capping.summarize_capping(train, caps).selectExpr(
        "'train' AS dataset", "*"
    )
    return train_summary.unionByName(
        capping.summarize_capping(production, caps).selectExpr(
            "'production' AS dataset", "*"
        )
    )


def exploratory_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair, split, impute, cap and encode the snapshot, fitting on the train split only, and validate the output."""
    output_path = resolve_output_folder(spark, output_dir)
    raw = read_table(spark, data_dir, "subscribers")
    splits = sampling.split_train_test(
        stage_as_parquet(repair_customers(raw).select(ID, LABEL, *ATTRIBUTES))
    )
    train = splits.filter(F.col(SPLIT) == "train")
    caps = capping.fit_caps(train)
    columns, _ = write_tables(
        output_path,
        matrix_columns=matrices.fit_matrix_columns(train, ATTRIBUTES),
        capping_log=capping.summarize_capping(splits, caps, [SPLIT]),
    )
    matrix = matrices.to_matrix(capping.apply_caps(splits, caps), columns)
    matrix = write_table(matrix, f"{output_path}/matrices", partition_by=[SPLIT])

    summary = matrices.stage_summary(raw, matrix)
    checks = (
        matrices.validate_matrix(matrix, columns.filter("category IS NOT NULL").count())
        .select(F.struct("*"))
        .scalar()
    )
    return summary.withColumn("checks", checks).select(*summary.columns, "checks.*")


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint_table(
        deduplicate_by_key(read_table(spark, data_dir, "subscribers")).select(ID, LABEL)
    )
