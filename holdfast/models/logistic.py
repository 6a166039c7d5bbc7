"""Regularised logistic regression that fits many models in shared passes over the data.

A grid search is about 180 fits, and Spark ML takes about 75 passes for each. Newton's method needs about ten,
and all models share them until each has converged. Every task returns the loss, gradient and Hessian of its
rows; the size of those aggregates is independent of the row count and linear in the number of inputs.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, count, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.models.encoding import Encoding, InputFeature
from holdfast.models.families import LinearModel
from holdfast.models.newton import NewtonSolver
from holdfast.plans.shards import ShardedDataset
from holdfast.schema import ID, LABEL
from holdfast.sources.tables import from_records

logger = logging.getLogger(__name__)

TOLERANCE = 1e-7
# Number of most frequent inputs that each get their own Hessian group. The rest are grouped by feature.
OWN_GROUPS = 128

TargetFunction = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def churn_labels(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the churn label and a sample weight of 1 for each row."""
    return np.asarray(rows[LABEL]), np.ones(rows.num_rows)


@dataclass(frozen=True, eq=False)
class Problem:
    """A grid of models on the same inputs and targets, one per inverse regularisation strength C and L1 ratio.

    Each model minimises its weighted loss plus ``((1 - l1_ratio) / 2 * sum(w ** 2) + l1_ratio * sum(abs(w))) / C``.
    The intercept is not penalised. ``start`` holds the initial weights followed by the initial intercept.
    """

    encoding: Encoding
    targets: TargetFunction = churn_labels
    strengths: Sequence[float] = (1.0,)
    l1_ratios: Sequence[float] = (0.0,)
    start: np.ndarray | float = 0.0


class _EvaluationRequest(NamedTuple):
    """The distinct trial points of a problem's unconverged fits. ``curved`` indexes those that need a Hessian."""

    problem: Problem
    groups: np.ndarray
    trials: np.ndarray
    curved: np.ndarray
    trial_of_fit: np.ndarray


class Solution:
    """The solvers for a problem, stored in ``fits`` and keyed by strength and L1 ratio."""

    def __init__(self, problem: Problem, groups: np.ndarray, tolerance: float):
        self.problem, self.groups = problem, groups
        penalty_mask = np.append(np.ones(len(problem.encoding)), 0)
        start = np.zeros_like(penalty_mask) + problem.start
        self.fits = {
            (c, ratio): NewtonSolver(
                start,
                penalty_mask * (1 - ratio) / c,
                penalty_mask * ratio / c,
                groups,
                tolerance,
            )
            for c, ratio in product(problem.strengths, problem.l1_ratios)
        }

    def model(self, strength: float = 1.0, l1_ratio: float = 0.0) -> LinearModel:
        """Return the fitted model for the given hyperparameters."""
        coefficients = self.fits[strength, l1_ratio].coefficients
        return LinearModel(
            self.problem.encoding, coefficients[:-1], float(coefficients[-1])
        )

    def unfinished(self) -> list[NewtonSolver]:
        """Return the solvers that have not converged."""
        return [solver for solver in self.fits.values() if not solver.is_done]

    def request(self) -> _EvaluationRequest:
        """Build the next pass's request. Hessians dominate a grid's cost, so its nearly converged fits skip them."""
        solvers = self.unfinished()
        trials, trial_indexes = np.unique(
            [solver.trial for solver in solvers], axis=0, return_inverse=True
        )
        hessian_indexes = np.unique(
            trial_indexes[
                [len(self.fits) == 1 or not solver.is_close for solver in solvers]
            ]
        )
        return _EvaluationRequest(
            self.problem, self.groups, trials, hessian_indexes, trial_indexes
        )

    def advance(
        self, request: _EvaluationRequest, aggregates: Sequence[np.ndarray]
    ) -> None:
        """Update each unconverged solver with the aggregates computed for the request."""
        loss, gradient, diagonal, packed = aggregates
        hessians = dict(
            zip(
                request.curved,
                zip(diagonal, _unpack_symmetric(packed), strict=True),
                strict=True,
            )
        )
        for solver, trial_index in zip(
            self.unfinished(), request.trial_of_fit, strict=True
        ):
            if trial_index in hessians:
                solver.advance(
                    loss[trial_index], gradient[trial_index], *hessians[trial_index]
                )
            else:
                solver.confirm(loss[trial_index], gradient[trial_index])


def solve(
    shards: ShardedDataset, problems: Sequence[Problem], tolerance: float = TOLERANCE
) -> list[Solution]:
    """Fit every model of every problem to convergence. Converged models are excluded from later passes."""
    groups = _curvature_groups(shards, [problem.encoding for problem in problems])
    solutions = [
        Solution(*pair, tolerance) for pair in zip(problems, groups, strict=True)
    ]
    for n_passes in count():
        active_solutions = [solution for solution in solutions if solution.unfinished()]
        if not active_solutions:
            logger.info("logistic regression converged in %d passes", n_passes)
            return solutions
        requests = [solution.request() for solution in active_solutions]
        results = batched(shards.total(partial(_evaluate_shard, requests)), 4)
        for solution, request, aggregates in zip(
            active_solutions, requests, results, strict=True
        ):
            solution.advance(request, aggregates)


def fit_logistic(
    train_df: DataFrame, encoding: Encoding, strength: float = 1.0
) -> tuple[LinearModel, float]:
    """Fit an L2-regularised churn model and return it with its final objective value."""
    with ShardedDataset(train_df.select(ID, LABEL, *encoding.features)) as shards:
        (solution,) = solve(shards, [Problem(encoding, strengths=(strength,))])
    return solution.model(strength), float(solution.fits[strength, 0.0].objective)


def coefficient_table(
    train_df: DataFrame, encoding: Encoding, strength: float = 1.0
) -> DataFrame:
    """Return the :func:`fit_logistic` weights, with the intercept at index -1. Single-class data has no finite fit."""
    records = []
    if train_df.select(LABEL).distinct().count() == 2:
        model, objective = fit_logistic(train_df, encoding, strength)
        terms = zip(
            (InputFeature("intercept"), *encoding.inputs),
            (model.intercept, *model.weights),
            strict=True,
        )
        for index, (input_feature, weight) in enumerate(terms, -1):
            records.append(
                {
                    "input_index": index,
                    **vars(input_feature),
                    "weight": weight,
                    "objective": objective,
                }
            )
    schema = "input_index int, feature string, category string, weight double, objective double"
    return from_records(train_df.sparkSession, records, schema)


def _curvature_groups(
    shards: ShardedDataset, encodings: Sequence[Encoding]
) -> list[np.ndarray]:
    """Return the Hessian group index of every input for each encoding, with the intercept last."""
    if all(len(encoding) <= OWN_GROUPS for encoding in encodings):
        return [np.arange(len(encoding) + 1) for encoding in encodings]
    groups = []
    for encoding, counts in zip(
        encodings, shards.total(partial(_count_input_usage, encodings)), strict=True
    ):
        rank = np.argsort(np.argsort(-counts, kind="stable"))
        feature_index = np.unique(
            [input_feature.feature for input_feature in encoding.inputs],
            return_inverse=True,
        )[1]
        group_keys = np.append(
            np.where(rank < OWN_GROUPS, rank, -1 - feature_index), OWN_GROUPS
        )
        groups.append(np.unique(group_keys, return_inverse=True)[1])
    return groups


def _count_input_usage(
    encodings: Sequence[Encoding], _shard: int, rows: pa.Table
) -> list[np.ndarray]:
    nonzero_counts = [np.zeros(len(encoding)) for encoding in encodings]
    for encoding, counts in zip(encodings, nonzero_counts, strict=True):
        for inputs in encoding.blocks(rows):
            counts[inputs.indexes] += np.count_nonzero(inputs.values, axis=0)
    return nonzero_counts


def _evaluate_shard(
    requests: Sequence[_EvaluationRequest], _shard: int, rows: pa.Table
) -> list[np.ndarray]:
    return [array for request in requests for array in _evaluate_problem(request, rows)]


def _evaluate_problem(
    request: _EvaluationRequest, rows: pa.Table
) -> tuple[np.ndarray, ...]:
    """Compute each trial's loss and gradient and, if requested, its Hessian diagonal and grouped upper triangle."""
    problem, groups, trials, hessian_indexes, _ = request
    labels, weights = problem.targets(rows)
    has_weight, n_groups = weights > 0, groups[-1] + 1
    labels = labels[has_weight]
    weights = weights[has_weight]
    loss = np.zeros(len(trials))
    group_hessians = np.zeros((len(hessian_indexes), n_groups, n_groups))
    gradient = np.zeros(trials.shape)
    diagonal = np.zeros((len(hessian_indexes), trials.shape[1]))

    for inputs in problem.encoding.blocks(
        rows if has_weight.all() else rows.filter(has_weight)
    ):
        label = labels[inputs.rows]
        weight = weights[inputs.rows]
        input_indexes = np.append(inputs.indexes, -1)
        values = np.vstack([inputs.values.T, np.ones(len(label))])
        margin = trials[:, input_indexes] @ values
        odds_against = np.exp(-np.abs(margin))
        max_prob = 1 / (1 + odds_against)
        variance = (
            odds_against[hessian_indexes] * max_prob[hessian_indexes] ** 2 * weight
        )
        loss += (
            np.maximum(margin, 0) - margin * label + np.log1p(odds_against)
        ) @ weight
        gradient[:, input_indexes] += (
            (np.where(margin > 0, max_prob, 1 - max_prob) - label) * weight
        ) @ values.T
        if not len(hessian_indexes):
            continue
        diagonal[:, input_indexes] += variance @ np.square(values).T
        group_sums = _sum_by_group(values, groups[input_indexes], n_groups)
        for hessian, stddev in zip(group_hessians, np.sqrt(variance), strict=True):
            scaled = group_sums * stddev
            hessian += scaled @ scaled.T
    return loss, gradient, diagonal, group_hessians[:, *np.triu_indices(n_groups)]


def _sum_by_group(values: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the rows of ``values`` by group."""
    if np.bincount(groups).max() > 1:
        return (groups == np.arange(n_groups)[:, None]).astype(float) @ values
    totals = np.zeros((n_groups, values.shape[1]))
    totals[groups] = values
    return totals


def _unpack_symmetric(upper_triangles: np.ndarray) -> np.ndarray:
    size = math.isqrt(2 * upper_triangles.shape[1])
    rows, columns = np.triu_indices(size)
    packed_indexes = np.empty((size, size), np.intp)
    packed_indexes[rows, columns] = packed_indexes[columns, rows] = np.arange(len(rows))
    return upper_triangles[:, packed_indexes]
