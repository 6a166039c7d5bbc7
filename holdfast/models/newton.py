"""Proximal Newton solver for a regularised model with any number of inputs (Lee, Sun and Saunders, 2014).

The full Hessian would grow quadratically with the number of inputs, so inputs are assigned to a bounded
number of *groups*, most with a single member. The Hessian is exact between groups and diagonal within them.
This only affects the steps taken: the optimum depends on the loss and gradient, which are exact for every input.
"""

from __future__ import annotations

import numpy as np

_DAMPING = 1e-7
_MIN_STEP_SIZE = 1e-9
# The quadratic subproblem has converged when an iteration adds less than this fraction of the total decrease.
_INNER_TOLERANCE = 1e-4
# A step whose predicted decrease is below this multiple of the tolerance is likely to be the last.
_MAX_ITERATIONS = 300
# The stale Hessian from before that step confirms convergence only below this fraction of the tolerance.
_CONVERGENCE_MARGIN = 0.25


class ConvergenceError(ArithmeticError):
    """Raised when the line search cannot reduce the objective of an unconverged model."""


class Curvature:
    """A symmetric Hessian approximation built from its ``diagonal`` and its sums per group pair, ``group_hessian``."""

    def __init__(
        self,
        groups: np.ndarray,
        diagonal: np.ndarray,
        group_hessian: np.ndarray,
        ridge: np.ndarray,
    ):
        group_diagonal = np.diagonal(group_hessian)
        self._groups = groups
        self._coupling = group_hessian - np.diag(group_diagonal)
        self._shares = (
            diagonal / np.maximum(group_diagonal, np.finfo(float).tiny)[groups]
        )
        self._diagonal = diagonal + ridge + _DAMPING * (1 + diagonal)

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the Hessian-vector product."""
        return self._diagonal * vector + self._spread(self._gathered(vector))

    def solve(self, rhs: np.ndarray, is_free: np.ndarray) -> np.ndarray:
        """Solve the linear system for the free variables, using a reduced system with one row per group."""
        inv_diagonal = is_free / self._diagonal
        system = (
            np.eye(len(self._coupling))
            + self._gathered(self._shares * inv_diagonal)[:, None] * self._coupling
        )
        return inv_diagonal * (
            rhs
            - self._spread(np.linalg.solve(system, self._gathered(rhs * inv_diagonal)))
        )

    def _gathered(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self._groups, self._shares * vector, len(self._coupling))

    def _spread(self, group_means: np.ndarray) -> np.ndarray:
        return self._shares * (self._coupling @ group_means)[self._groups]


class NewtonSolver:
    """Minimises a loss plus ``sum(ridge * w ** 2 / 2 + lasso * abs(w))``, given the loss at each ``trial`` point.

    ``is_done`` is set when the next step's predicted decrease is below ``tolerance`` times the objective. While
    ``is_close`` is set, :meth:`confirm` can usually verify convergence without recomputing the Hessian.
    """

    def __init__(
        self,
        start: np.ndarray,
        ridge: np.ndarray,
        lasso: np.ndarray,
        groups: np.ndarray,
        tolerance: float,
    ):
        self.coefficients = self.trial = start
        self.objective = np.inf
        self.is_done = False
        self.is_close = False
        self._ridge = ridge
        self._lasso = lasso
        self._groups = groups
        self._tolerance = tolerance
        self._promised = 0.0
        self._length = 1.0
        self._curvature = None

    def advance(
        self,
        loss: float,
        gradient: np.ndarray,
        diagonal: np.ndarray,
        group_hessian: np.ndarray,
    ) -> None:
        """Accept the trial point and compute the next if it gives sufficient decrease; otherwise halve the step."""
        objective, self.is_close = self._objective_at_trial(loss), False
        if not self._keeps_promise(objective):
            self.trial, self._length = (
                self.trial + self.coefficients
            ) / 2, self._length / 2
            if self._length < _MIN_STEP_SIZE or np.isinf(self.objective):
                raise ConvergenceError(
                    f"the fit is stuck at an objective of {min(objective, self.objective)}"
                )
            return
        self.coefficients, self.objective, self._length = self.trial, objective, 1.0
        self._curvature = Curvature(self._groups, diagonal, group_hessian, self._ridge)
        self.trial, self._promised = self._best_if_quadratic(
            gradient + self._ridge * self.trial, self._curvature
        )
        self.is_done = self._promised < self._tolerance * max(objective, 1)
        self.is_close = self._promised < _MAX_ITERATIONS * self._tolerance * max(
            objective, 1
        )

    def confirm(self, loss: float, gradient: np.ndarray) -> None:
        """Stop at the trial point if the previous Hessian shows convergence; otherwise defer to :meth:`advance`."""
        objective, self.is_close = self._objective_at_trial(loss), False
        if self._keeps_promise(objective):
            _, predicted_decrease = self._best_if_quadratic(
                gradient + self._ridge * self.trial, self._curvature
            )
            if predicted_decrease < _CONVERGENCE_MARGIN * self._tolerance * max(
                objective, 1
            ):
                self.coefficients, self.objective, self.is_done = (
                    self.trial,
                    objective,
                    True,
                )

    def _objective_at_trial(self, loss: float) -> float:
        return loss + self._ridge @ self.trial**2 / 2 + self._lasso @ np.abs(self.trial)

    def _keeps_promise(self, objective: float) -> bool:
        return objective <= self.objective - self._length * self._promised / 4

    def _best_if_quadratic(
        self, gradient: np.ndarray, hessian: Curvature
    ) -> tuple[np.ndarray, float]:
        """Solve the quadratic subproblem at the trial point and return the coefficients and predicted decrease.

        Each iteration fixes the signs, which makes the objective smooth, and takes a Newton step that clips
        L1-penalised coefficients at zero.
        """
        point = self.trial
        total_decrease = 0.0
        has_l1_penalty = self._lasso > 0
        while True:
            signs = np.where(point == 0, -np.sign(gradient), np.sign(point))
            is_free = (point != 0) | (np.abs(gradient) > self._lasso) | ~has_l1_penalty
            while True:
                direction = hessian.solve(-gradient - self._lasso * signs, is_free)
                opposes_sign = has_l1_penalty & (direction * signs < 0)
                if not (opposes_sign & (point == 0)).any():
                    break
                is_free &= ~(opposes_sign & (point == 0))

            zero_crossings = np.divide(
                -point, direction, out=np.full(len(point), np.inf), where=opposes_sign
            )
            step_size = 1.0
            while True:
                step = np.where(
                    zero_crossings <= step_size, -point, step_size * direction
                )
                gradient_delta = hessian.times(step)
                decrease = self._lasso @ (
                    np.abs(point) - np.abs(point + step)
                ) - step @ (gradient + gradient_delta / 2)
                if decrease > 0 or step_size <= zero_crossings.min():
                    break
                step_size = max(step_size / 4, zero_crossings.min())
            if not decrease > 0:
                return point, total_decrease
            point = point + step
            gradient = gradient + gradient_delta
            total_decrease = total_decrease + decrease
            if step_size < zero_crossings.min() and (
                decrease <= _INNER_TOLERANCE * total_decrease
                or not has_l1_penalty.any()
            ):
                return point, total_decrease
