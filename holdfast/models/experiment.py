"""Train candidate models on a shared train/test split and write the results to one folder."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.confusion import OUTCOMES
from holdfast.functions.randomness import SEED
from holdfast.models import trees
from holdfast.models.fair import FairnessSettings, fit_equalized_odds
from holdfast.models.families import Model, PriorBaseline
from holdfast.models.logistic import fit_logistic
from holdfast.models.network import NetworkSettings, fit_network
from holdfast.models.registry import ModelRegistry, Run
from holdfast.models.scoring import input_vectors, score
from holdfast.models.store import load_model, save_model
from holdfast.operators import fairness
from holdfast.operators.classification import select_best_threshold
from holdfast.operators.cleaning import clean_customers, drop_leakage
from holdfast.operators.preprocessing import fit_encoding
from holdfast.operators.profiling import fingerprint
from holdfast.operators.ranking import model_quality
from holdfast.operators.runs import QUALITY_METRICS
from holdfast.operators.sampling import assign_splits, simple_sample, split_train_test
from holdfast.plans.bounded import collect_bounded
from holdfast.plans.lineage import stage_as_parquet
from holdfast.plans.tasks import run_concurrently
from holdfast.schema import ID, LABEL, SPLIT
from holdfast.sources import folders, sinks
from holdfast.sources.tables import from_records

_INPUTS_SCHEMA = """input_index int, feature string, category string, fill_number double, fill_text string,
    center double, spread double"""
_LOSSES_SCHEMA = (
    "epoch int, train_loss double, validation_loss double, learning_rate double"
)


def write_splits(snapshot_df: DataFrame, folder: str) -> tuple[DataFrame, str]:
    """Clean a raw snapshot, drop leakage and write stratified splits. Return the splits and their dataset version."""
    cleaned_df = stage_as_parquet(clean_customers(snapshot_df))
    version = fingerprint(cleaned_df).first()["fingerprint"]
    splits_df = split_train_test(drop_leakage(cleaned_df)).withColumn(
        "dataset_version", F.lit(version)
    )
    return (
        sinks.write_table(splits_df, f"{folder}/splits", partition_by=[SPLIT]),
        version,
    )


@dataclass(frozen=True)
class TrainingRecipe:
    """A candidate model's training function and hyperparameters, called as ``fit(experiment, **params)``.

    ``validates`` means that 10% of the training rows are held out for validation. ``ranks`` means that the
    predicted probabilities are intended for ranking customers.
    """

    fit: Callable[..., Model]
    params: Mapping[str, object]
    validates: bool = False
    ranks: bool = True


def _train_prior_baseline(experiment: Experiment) -> Model:
    return PriorBaseline(
        experiment.encoding, experiment.train.agg(F.zeroifnull(F.avg(LABEL))).first()[0]
    )


def _train_logistic(experiment: Experiment, strength: float) -> Model:
    return fit_logistic(experiment.train, experiment.encoding, strength)[0]


def _train_random_forest(experiment: Experiment, **params: int) -> Model:
    return trees.fit_ensemble(
        experiment.encoded_train(), experiment.encoding, trees.forest(**params)
    )


def _train_gradient_boosting(experiment: Experiment, **params: float) -> Model:
    return trees.fit_ensemble(
        experiment.encoded_train(), experiment.encoding, trees.boosting(**params)
    )


def _train_equalized_odds(experiment: Experiment, **params: object) -> Model:
    return fit_equalized_odds(
        experiment.train, experiment.encoding, FairnessSettings(**params)
    )


def _train_network(experiment: Experiment, **params: object) -> Model:
    df = experiment.splits_with_validation.filter(F.col(SPLIT) != "test")
    model, history = fit_network(
        df, F.col(SPLIT) == "validation", experiment.encoding, NetworkSettings(**params)
    )
    losses_df = from_records(
        df.sparkSession, [epoch._asdict() for epoch in history], _LOSSES_SCHEMA
    )
    sinks.write_table(losses_df, f"{experiment.folder}/network_losses")
    return model


RECIPES = {
    "dummy_stratified": TrainingRecipe(_train_prior_baseline, {}),
    "log_reg": TrainingRecipe(_train_logistic, {"strength": 1.0}),
    "random_forest": TrainingRecipe(
        _train_random_forest, {"trees": 200, "depth": 10, "seed": SEED}
    ),
    "gradient_boosting": TrainingRecipe(
        _train_gradient_boosting, {"trees": 100, "depth": 4, "rate": 0.1, "seed": SEED}
    ),
    "log_reg_mitigated": TrainingRecipe(
        _train_equalized_odds, asdict(FairnessSettings()), ranks=False
    ),
    "mlp": TrainingRecipe(_train_network, asdict(NetworkSettings()), validates=True),
}
BASELINE_MODELS = ("dummy_stratified", "log_reg", "random_forest", "gradient_boosting")


def mask_non_ranking_probabilities(
    scores_df: DataFrame, recipes: Mapping[str, TrainingRecipe] = RECIPES
) -> DataFrame:
    """Set ``probability`` to null for models whose scores are not intended for ranking customers."""
    is_non_ranking = F.col("model_name").isin(
        [name for name, recipe in recipes.items() if not recipe.ranks]
    )
    return scores_df.withColumn(
        "probability", F.when(~is_non_ranking, F.col("probability"))
    )


@dataclass(frozen=True)
class Champion:
    """The latest exported model in a training folder, with the dataset splits used to fit it."""

    name: str
    model: Model
    dataset_version: str
    splits: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Champion | None:
        """Load the champion, or return None if no model has been exported."""
        registry = ModelRegistry(spark, folder)
        splits_df = sinks.read_committed(spark, f"{folder}/splits")
        if not registry.versions():
            return None
        model, version = registry.load()
        selection = registry.selection(version)
        if (
            splits_df.select("dataset_version").first()[0]
            != selection.fitted_on_version
        ):
            raise ValueError(
                f"{folder} no longer holds the split that {version} was fitted on"
            )
        return cls(selection.run_name, model, selection.fitted_on_version, splits_df)


class Experiment:
    """Shared training context: dataset splits, an encoding fitted on the training set, and an output folder."""

    def __init__(
        self,
        snapshot_df: DataFrame,
        folder: str,
        recipes: Mapping[str, TrainingRecipe] = RECIPES,
    ):
        self._spark = snapshot_df.sparkSession
        self.folder = folder
        self.recipes = recipes
        self.splits, self.dataset_version = write_splits(snapshot_df, folder)
        self.train = self.splits.filter(F.col(SPLIT) == "train")
        self.encoding = fit_encoding(self.train)
        self.registry = ModelRegistry(self._spark, folder)
        self._encoding_lock = threading.Lock()

    @cached_property
    def splits_with_validation(self) -> DataFrame:
        """The splits with a random 10% of the training rows reassigned to ``validation``."""
        assigned_df = assign_splits(
            self.train, {"validation": simple_sample(lambda n: n // 10)}
        )
        train_val_df = assigned_df.withColumn(
            SPLIT, F.expr("if(validation = 0, 'validation', 'train')")
        ).drop("validation")
        return train_val_df.unionByName(self.splits.filter(F.col(SPLIT) == "test"))

    def encoded_train(self) -> DataFrame:
        """Return the encoded training set. The first call writes all encoded splits for reuse by models and tools."""
        with self._encoding_lock:
            return self._encoded_splits.filter(F.col(SPLIT) == "train")

    def new_run(self, name: str) -> Run:
        """Create a run for the named recipe and this dataset version, without metrics."""
        return Run(
            name, {**self.recipes[name].params, "dataset_version": self.dataset_version}
        )

    def model(self, name: str) -> Model:
        """Fit and save the named model, or load it if a previous attempt already saved it."""
        recipe = self.recipes[name]
        path = f"{self.folder}/models/{name}/{self.new_run(name).run_id}"
        if folders.exists(self._spark, path):
            return load_model(self._spark, path)
        model = recipe.fit(self, **recipe.params)
        save_model(self._spark, model, name, path)
        return model

    def run(self, names: Sequence[str]) -> DataFrame:
        """Train the named models, record a run for each, and return their scores for all customers."""
        runs = {name: self.new_run(name) for name in names}
        models = run_concurrently(
            self._spark, {name: partial(self.model, name) for name in names}, len(names)
        )
        combined_df = reduce(
            DataFrame.unionByName,
            (self._scores(name, model) for name, model in models.items()),
        )
        stored_df = sinks.write_partitions(
            combined_df, f"{self.folder}/scores", "model_name"
        )
        scores_df = stored_df.filter(F.col("model_name").isin(*names))
        self._measure(scores_df, runs)
        self.registry.record(list(runs.values()))
        return scores_df

    @cached_property
    def _encoded_splits(self) -> DataFrame:
        input_records = [
            {"input_index": index, **vars(item)}
            for index, item in enumerate(self.encoding.inputs)
        ]
        encoding_df = from_records(self._spark, input_records, _INPUTS_SCHEMA)
        sinks.write_table(encoding_df, f"{self.folder}/encoding")
        vectors_df = input_vectors(self.splits, self.encoding, [ID, LABEL, SPLIT])
        return sinks.write_table(
            vectors_df, f"{self.folder}/encoded_splits", partition_by=[SPLIT]
        )

    def _scores(self, name: str, model: Model) -> DataFrame:
        splits_df = (
            self.splits_with_validation if self.recipes[name].validates else self.splits
        )
        return score(splits_df, model, [ID, SPLIT, LABEL]).select(
            F.lit(name).alias("model_name"), "*"
        )

    def _measure(self, scores_df: DataFrame, runs: Mapping[str, Run]) -> None:
        """Update each run's metrics in place. Metric names are prefixed with their split, except for the test split."""
        keys, scores_df = ["model_name"], mask_non_ranking_probabilities(
            scores_df, self.recipes
        )
        test_df = scores_df.filter(F.col(SPLIT) == "test")
        gaps_df = fairness.compute_fairness_gaps(
            fairness.group_outcomes(test_df, keys, self.splits, ["gender"]), keys
        )
        queries = {
            "quality": lambda: model_quality(scores_df, [*keys, SPLIT]).select(
                *keys, SPLIT, *QUALITY_METRICS, *OUTCOMES
            ),
            "threshold": lambda: select_best_threshold(test_df, keys).selectExpr(
                *keys,
                "threshold_pct / 100 AS best_threshold",
                "net_value AS best_threshold_net_value",
            ),
            "gaps": lambda: gaps_df.selectExpr(
                *keys,
                "parity_gap AS dp_diff_gender",
                "equalized_odds_gap AS eo_diff_gender",
            ),
        }

        def collect_metrics(query: Callable[[], DataFrame]) -> list[dict]:
            return collect_bounded(query(), 3 * len(runs), "models and splits")

        results = run_concurrently(
            self._spark,
            {name: partial(collect_metrics, query) for name, query in queries.items()},
        )
        for row in chain.from_iterable(results.values()):
            run, split = runs[row.pop("model_name")], row.pop(SPLIT, "test")
            run.metrics |= {
                name if split == "test" else f"{split}_{name}": value
                for name, value in row.items()
            }
