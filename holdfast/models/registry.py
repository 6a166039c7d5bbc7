"""Registry of the training runs and exported models in a training folder.

``runs`` is a table with the ``model_runs`` schema. ``exports`` has one numbered folder per champion model; the
latest is the current champion, and earlier versions can still be loaded.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.families import Model
from holdfast.models.store import ModelNotFoundError, load_model, save_model
from holdfast.sources import folders, sinks
from holdfast.sources.tables import SCHEMAS, from_records, read_with_table_schema

EXPERIMENT = "churn"

_METADATA_SCHEMA = """model_version string, run_id string, run_name string, selection_rule string,
    metrics map<string, double>, dataset_version string, fitted_on_version string, exported_at timestamp"""


@dataclass
class Run:
    """A training run for one model. Its ID is derived from its name and parameters, so it is stable across restarts."""

    name: str
    params: Mapping[str, object]
    metrics: dict[str, float | None] = field(default_factory=dict)
    start_time: datetime = field(default_factory=lambda: datetime.now(UTC))

    @property
    def run_id(self) -> str:
        """A 32-character hex hash of the run name and parameters."""
        payload = json.dumps([self.name, self.params], sort_keys=True, default=str)
        return hashlib.sha256(payload.encode()).hexdigest()[:32]


@dataclass(frozen=True)
class SelectionMetadata:
    """An exported model's lineage: the selected run, the selection rule, and the selection and training datasets."""

    run_id: str
    run_name: str
    selection_rule: str
    metrics: Mapping[str, float | None]
    dataset_version: str
    fitted_on_version: str


class ModelRegistry:
    """Manages the runs and exports under one folder. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self._runs = f"{base_path}/runs"
        self._exports = f"{base_path}/exports"

    def record(self, runs: Sequence[Run]) -> None:
        """Append the runs that have not been recorded yet, omitting null metrics."""
        records = [
            {
                "run_id": run.run_id,
                "experiment_id": EXPERIMENT,
                "run_name": run.name,
                "run_status": "FINISHED",
                "start_time": run.start_time,
                "params": [(name, str(value)) for name, value in run.params.items()],
                "metrics": [
                    (name, float(value))
                    for name, value in run.metrics.items()
                    if value is not None
                ],
            }
            for run in runs
        ]
        sinks.write_partitions(
            from_records(self._spark, records, SCHEMAS["model_runs"]),
            self._runs,
            "run_id",
            replace=False,
        )

    def runs(self) -> DataFrame:
        """Return all recorded runs."""
        return read_with_table_schema(self._spark, self._runs, "model_runs")

    def versions(self) -> list[str]:
        """List the exported versions, oldest first. Each consists of a sequence number and a label."""
        return folders.list_folder(self._spark, self._exports)

    def labels(self) -> list[str]:
        """List the labels of :meth:`versions`, so a job can check what it has already exported."""
        return [version.partition("-")[2] for version in self.versions()]

    def export(
        self,
        model: Model,
        label: str,
        selection: SelectionMetadata,
        candidates_df: DataFrame,
    ) -> str:
        """Promote the model to champion and return its version. Publishes model, metadata and candidates together."""
        sequence_number = 1 + max(
            (int(version.partition("-")[0]) for version in self.versions()), default=0
        )
        version = f"{sequence_number:06d}-{label}"
        metadata = {
            **vars(selection),
            "model_version": version,
            "exported_at": datetime.now(UTC),
        }
        with folders.publishing(
            self._spark, f"{self._exports}/{version}"
        ) as staging_dir:
            save_model(self._spark, model, version, f"{staging_dir}/model")
            sinks.write_files(
                from_records(self._spark, [metadata], _METADATA_SCHEMA),
                f"{staging_dir}/metadata",
                "json",
            )
            sinks.write_files(candidates_df, f"{staging_dir}/candidates", "json")
        return version

    def selection(self, version: str) -> SelectionMetadata:
        """Read the selection metadata for an exported version."""
        metadata_df = self._spark.read.json(
            f"{self._exports}/{version}/metadata", _METADATA_SCHEMA
        )
        return SelectionMetadata(
            **metadata_df.drop("model_version", "exported_at").first().asDict()
        )

    def load(self, version: str | None = None) -> tuple[Model, str]:
        """Load an exported model and return it with its version. Defaults to the current champion."""
        versions = self.versions()
        if not versions or version not in (None, *versions):
            raise ModelNotFoundError(f"no export {version or ''} under {self._exports}")
        version = version or versions[-1]
        return load_model(self._spark, f"{self._exports}/{version}/model"), version
