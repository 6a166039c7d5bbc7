"""Tests for computation that is shared or skipped across the fits of a hyperparameter grid."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from holdfast.models.encoding import Encoding, InputFeature
from holdfast.models.logistic import Problem, solve
from holdfast.models.newton import NewtonSolver


def test_grid_matches_individual_fits_with_fewer_hessians():
    rng, hessian_counts = np.random.default_rng(0), []
    a, b = rng.normal(size=(2, 5_000))
    rows = pa.table(
        {
            "a": a,
            "b": b,
            "churn": (a - b / 2 + rng.logistic(size=5_000) > 0).astype(int),
        }
    )
    encoding = Encoding(
        tuple(InputFeature(name, None, 0.0, None, 0.0, 1.0) for name in "ab")
    )

    def counting_total(kernel):
        sums = kernel(0, rows)
        hessian_counts.append(len(sums[3]))
        return sums

    shards = SimpleNamespace(total=counting_total)
    (grid,) = solve(
        shards,
        [Problem(encoding, strengths=(0.001, 0.1, 10.0), l1_ratios=(0.0, 0.5, 1.0))],
    )
    first_pass_count, *later_pass_counts = hessian_counts
    hessian_counts.clear()
    for (c, l1_ratio), fit in grid.fits.items():
        (individual,) = solve(
            shards, [Problem(encoding, strengths=(c,), l1_ratios=(l1_ratio,))]
        )
        assert fit.coefficients == pytest.approx(
            individual.fits[c, l1_ratio].coefficients, abs=1e-10
        )
    assert first_pass_count == 1
    assert sum(later_pass_counts) < sum(hessian_counts) - len(grid.fits)


def test_stale_hessian_does_not_cause_false_convergence():
    solver = NewtonSolver(np.zeros(1), np.zeros(1), np.zeros(1), np.zeros(1, int), 1e-7)
    solver.advance(5.0, np.array([0.01]), np.ones(1), np.ones((1, 1)))
    trial = solver.trial
    assert solver.is_close
    solver.confirm(4.9, np.array([0.01]))
    assert (solver.is_done, solver.is_close, solver.trial is trial) == (
        False,
        False,
        True,
    )
