"""Train a classifier with approximately equalized odds by reduction to weighted logistic regression.

Implements the exponentiated-gradient reduction of Agarwal et al. (2018). A *cell* is a (group, churn label) pair.
Each iteration raises the cost of predicting churn in cells whose selection rate exceeds their class mean, lowers
it in cells below the mean, and refits. The result is the lowest-error mixture of those models subject to the
fairness constraints. Training uses all rows; tasks return only a few aggregates per cell.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from holdfast.models.encoding import Encoding
from holdfast.models.families import LinearModel, Mixture
from holdfast.models.logistic import Problem, solve
from holdfast.plans.shards import ShardedDataset
from holdfast.schema import ID, LABEL

# Bound each cell's Lagrange multiplier, in errors per row, so a tiny group cannot dominate the fit.
_MULTIPLIER_BOUND = 2.0
_STEP_SIZE = 2.5
_FIT_TOLERANCE = 1e-5

_CellIndexer = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class FairnessSettings:
    """The categorical protected attribute and the allowed gap between a group's selection rate and its class mean."""

    attribute: str = "gender"
    slack: float = 0.02
    max_iterations: int = 15


def fit_equalized_odds(
    train_df: DataFrame, encoding: Encoding, settings: FairnessSettings
) -> Mixture:
    """Fit a mixture of linear classifiers, stopping early once its fairness gaps are within the slack."""
    groups = [
        item.category for item in encoding.inputs if item.feature == settings.attribute
    ]
    cell_indexer = partial(_get_cell_indexes, settings.attribute, groups)
    log_multipliers = np.zeros((2, len(groups) + 1, 2))
    penalties = np.zeros(log_multipliers.shape[1:])
    warm_start = 0.0
    models, errors, gaps = [], [], []

    with ShardedDataset(train_df.select(ID, LABEL, *encoding.features)) as shards:
        for _ in range(settings.max_iterations):
            problem = Problem(
                encoding,
                partial(_cost_sensitive_targets, cell_indexer, penalties),
                start=warm_start,
            )
            (solution,) = solve(shards, [problem], _FIT_TOLERANCE)
            models.append(solution.model())
            counts, selected = shards.total(
                partial(_count_selections, cell_indexer, penalties.shape, models[-1])
            )
            selection_rates = selected / np.maximum(counts, 1)
            gap = np.where(
                counts > 0,
                selection_rates - _weighted_class_means(selection_rates, counts),
                0,
            )
            gaps.append(gap.ravel())
            errors.append(
                (selected[:, 0].sum() + (counts - selected)[:, 1].sum()) / counts.sum()
            )

            mixture_weights, is_fair = _solve_mixture_weights(
                np.array(errors), np.array(gaps), counts.ravel(), settings.slack
            )
            if is_fair:
                break
            log_multipliers += _STEP_SIZE * (np.stack([gap, -gap]) - settings.slack)
            upper_weights, lower_weights = np.exp(log_multipliers)
            multipliers = (
                _MULTIPLIER_BOUND
                * (upper_weights - lower_weights)
                / (1 + upper_weights + lower_weights)
            )
            penalties, warm_start = (
                multipliers - _weighted_class_means(multipliers, counts),
                solution.fits[1.0, 0.0].coefficients,
            )

    active = np.flatnonzero(mixture_weights)
    weights, intercepts = zip(
        *((models[i].weights, models[i].intercept) for i in active), strict=True
    )
    return Mixture(
        encoding,
        np.array(weights),
        np.array(intercepts),
        mixture_weights[active] / mixture_weights.sum(),
    )


def _weighted_class_means(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return (values * counts).sum(axis=0) / np.maximum(counts.sum(axis=0), 1)


def _get_cell_indexes(
    attribute: str, groups: list[str], rows: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's group index and label. Null and unknown groups share the last index."""
    group_indexes = pc.index_in(rows[attribute], pa.array(groups, rows[attribute].type))
    return np.asarray(group_indexes.fill_null(len(groups))), np.asarray(rows[LABEL])


def _cost_sensitive_targets(
    cell_of: _CellIndexer, prices: np.ndarray, rows: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's lower-cost prediction as its target and the cost difference as its sample weight."""
    group, label = cell_of(rows)
    selection_cost = 1 - 2 * label + prices[group, label]
    return (selection_cost < 0).astype(float), np.abs(selection_cost)


def _count_selections(
    cell_of: _CellIndexer,
    shape: tuple[int, int],
    model: LinearModel,
    _shard: int,
    rows: pa.Table,
) -> list[np.ndarray]:
    """Count the rows and positive predictions in each cell."""
    cell_ids = np.ravel_multi_index(cell_of(rows), shape)
    is_selected = np.zeros(rows.num_rows, bool)
    for inputs in model.encoding.blocks(rows):
        is_selected[inputs.rows] = inputs @ model.weights + model.intercept >= 0
    return [
        np.bincount(ids, minlength=np.prod(shape)).reshape(shape)
        for ids in (cell_ids, cell_ids[is_selected])
    ]


def _solve_mixture_weights(
    errors: np.ndarray, gaps: np.ndarray, counts: np.ndarray, slack: float
) -> tuple[np.ndarray, bool]:
    """Return the mixture weights and whether they satisfy the slack, with a tolerance of one row per cell.

    Constraint violations are penalised in proportion to cell size, so large cells take priority when the
    constraints cannot all be met. Each step applies the pairwise weight transfer that most reduces the objective.
    """

    def compute_violations(weights: np.ndarray) -> np.ndarray:
        return np.maximum(np.abs(weights @ gaps) - slack - 1 / np.maximum(counts, 1), 0)

    def objective(weights: np.ndarray) -> np.ndarray:
        return weights @ errors + compute_violations(weights) ** 2 @ counts

    identity = np.eye(len(errors))
    weights, step_sizes = identity[np.argmin(objective(identity))], 0.5 ** np.arange(12)
    for _ in range(500):
        active = np.flatnonzero(weights)
        directions = (identity[:, None] - identity[active]) * weights[active, None]
        candidates = (weights + np.multiply.outer(step_sizes, directions)).reshape(
            -1, len(errors)
        )
        best_weights = candidates[np.argmin(objective(candidates))]
        if objective(best_weights) > objective(weights) - 1e-9:
            break
        weights = best_weights
    return weights, bool(compute_violations(weights).max() < slack / 10)
