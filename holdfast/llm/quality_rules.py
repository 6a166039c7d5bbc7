"""Map-only quality filter: heuristic rules followed by calibrated logistic regression on hashed n-grams."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import (
    lengths_to_offsets,
    broadcast,
    to_buffers,
    apply_text_udf,
)
from holdfast.llm.labelled import LabelledSample, SampleLimits
from holdfast.llm.ngrams import SLICE_BYTES, SparseFeatures
from holdfast.llm.words import ASCII_WHITESPACE, WordWindows, Words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

_HASH_BITS = 18
_NUM_FOLDS = 3
_L2_PENALTY = 0.05
# Training stops once the relative change in the dual variables over one epoch is within this tolerance.
_TOLERANCE = 1e-2
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Thresholds:
    """Base rule limits on word count and repetition, and the minimum probability for texts that pass them."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model: the probability of good quality is ``sigmoid(features @ weights + intercept)``."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, size: SampleLimits = SampleLimits()
    ) -> QualityModel:
        """Train on a bounded sample of ``labels`` (``doc_id`` and ``quality``).

        Fits one L2-regularised model per fold, then calibrates the averaged model on the out-of-fold margins
        (Platt scaling). Training is skipped if either class has fewer than three texts: every probability is
        then 0.5, so only the base rules affect filtering.
        """
        sample = LabelledSample.draw(docs, labels, _HASH_BITS, size)
        targets = sample.labels
        n_bad, n_good = np.bincount(targets, minlength=2)
        if min(n_bad, n_good) < _NUM_FOLDS:
            return cls(np.zeros(1 << _HASH_BITS), 0.0)

        rows = [row for block in sample.blocks for row in block.rows()]
        folds = (
            np.where(targets == 1, np.cumsum(targets), np.cumsum(1 - targets))
            % _NUM_FOLDS
        )
        models = [
            _fit_ridge_logistic(rows, targets, np.flatnonzero(folds != fold))
            for fold in range(_NUM_FOLDS)
        ]
        margins = [
            np.concatenate([block.times(weights) for block in sample.blocks])
            for weights in models
        ]
        smoothed_targets = np.where(
            targets == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2)
        )
        slope, intercept = _fit_platt_scaling(
            np.choose(folds, margins), smoothed_targets
        )
        return cls(slope * np.mean(models, axis=0), float(intercept))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is of good quality."""
        return _sigmoid(
            SparseFeatures.of(texts, _HASH_BITS).times(self.weights) + self.intercept
        )

    def judge(
        self, docs: DataFrame, thresholds: Thresholds = Thresholds()
    ) -> DataFrame:
        """Return ``doc_id``, :func:`compute_text_counts`, ``base_failed``, ``kept`` and ``probability`` per input row.

        Null and empty texts have no words and fail the base rules. Duplicate and null ids do not affect the result.
        """
        metrics_df = docs.select(
            "doc_id", self._measures(docs).alias("measures")
        ).select("doc_id", "measures.*")
        return metrics_df.select(
            "doc_id", *_COUNT_COLUMNS, *_build_filter_flags(thresholds), "probability"
        )

    def filter(
        self, docs: DataFrame, thresholds: Thresholds = Thresholds()
    ) -> DataFrame:
        """Return the rows that :meth:`judge` flags as ``kept``, with all input columns."""
        metrics_df = docs.select(
            F.struct("*").alias("row"), self._measures(docs).alias("measures")
        )
        return (
            metrics_df.select("row", "measures.*")
            .filter(_build_filter_flags(thresholds)[1])
            .select("row.*")
        )

    def _measures(self, docs: DataFrame) -> Column:
        model = broadcast(docs.sparkSession, self)
        schema = (
            ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
            + ", probability double"
        )
        return apply_text_udf(
            docs,
            lambda texts: {
                **compute_text_counts(texts),
                "probability": model().probabilities(texts),
            },
            schema,
            SLICE_BYTES,
        )


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute exact word, symbol and repetition counts for each text.

    ``word_chars`` counts the code points in words, and ``n_symbols`` the characters in :data:`SYMBOLS`.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by any 8-gram that occurs more than once in the text, including its first occurrence.
    """
    words = Words.of(texts)
    word_offsets = lengths_to_offsets(words.per_text)
    windows = WordWindows.of(words, REPEAT_WINDOW)
    is_repeat = np.zeros(len(words.rows), bool)
    repeat_starts = windows.firsts[windows.repeated]
    for offset in range(REPEAT_WINDOW):
        is_repeat[repeat_starts + offset] = True

    data, byte_offsets = to_buffers(texts)
    is_symbol = np.zeros(len(data), bool)
    for symbol in SYMBOLS.encode():
        is_symbol |= data == symbol

    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_ltrim(lines.flatten(), ASCII_WHITESPACE), "")
    line_codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    line_keys = np.sort(
        pc.list_parent_indices(lines).filter(has_word).to_numpy() << 32 | line_codes
    )
    return {
        "n_words": words.per_text,
        "word_chars": np.diff(
            lengths_to_offsets(pc.utf8_length(words.distinct).to_numpy()[words.codes])[
                word_offsets
            ]
        ),
        "n_symbols": np.diff(np.searchsorted(np.flatnonzero(is_symbol), byte_offsets)),
        "n_dup_lines": np.bincount(
            line_keys[1:][line_keys[1:] == line_keys[:-1]] >> 32, minlength=len(texts)
        ),
        "n_repeat_words": np.diff(lengths_to_offsets(is_repeat)[word_offsets]),
    }


def _build_filter_flags(limits: Thresholds) -> tuple[Column, Column]:
    n_words = F.col("n_words")
    failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    return failed.alias("base_failed"), (
        ~failed & (F.col("probability") >= limits.min_probability)
    ).alias("kept")


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _fit_ridge_logistic(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    train_indices: np.ndarray,
) -> np.ndarray:
    """Fit weights on the training rows by stochastic dual coordinate ascent (Shalev-Shwartz and Zhang, 2013).

    The optimal weights are a linear combination of the rows, where each coefficient (dual variable) is the row's
    residual divided by the L2 penalty. Each step solves this for one unit-norm row. Calibration adds the intercept.
    """
    weights = np.zeros(1 << _HASH_BITS)
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    while True:
        prev_duals = duals.copy()
        for row in rng.permutation(train_indices):
            buckets = rows[row][0].astype(np.intp)
            values = rows[row][1].astype(float)
            active_weights = weights[buckets]
            dual = _solve_dual_coordinate(
                float(np.einsum("i,i", active_weights, values) - duals[row]),
                int(labels[row]),
            )
            weights[buckets], duals[row] = (
                active_weights + (dual - duals[row]) * values,
                dual,
            )
        if np.abs(duals - prev_duals).sum() <= _TOLERANCE * np.abs(duals).sum():
            return weights


def _solve_dual_coordinate(partial_margin: float, label: int) -> float:
    """Solve for one row's dual variable by Newton's method. Starting at a margin of 0 prevents overshooting."""
    dual, step = -partial_margin, math.inf
    while abs(step) > 1e-6:
        prob = (1 + math.tanh((partial_margin + dual) / 2)) / 2
        step = (label - prob - _L2_PENALTY * dual) / (_L2_PENALTY + prob * (1 - prob))
        dual += step
    return dual


def _fit_platt_scaling(margins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that calibrate the margins to the targets, using damped Newton steps."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    params = np.zeros(2)
    decrement_sq = math.inf
    while decrement_sq > 1e-12:
        probs = _sigmoid(inputs @ params)
        gradient = inputs.T @ (targets - probs) - _L2_PENALTY * params
        step = np.linalg.solve(
            inputs.T * probs * (1 - probs) @ inputs + _L2_PENALTY * np.eye(2), gradient
        )
        decrement_sq = gradient @ step
        params += step / (1 + math.sqrt(decrement_sq))
    return params
