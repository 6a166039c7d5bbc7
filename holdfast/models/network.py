"""Distributed training of the neural network churn classifier.

Spark ML's multilayer perceptron has no ReLU, batch normalisation, dropout or Adam. Here every shard runs an epoch
of mini-batches from the same weights, and the results are averaged, weighted by row count (McMahan et al., 2017).
Each epoch is one Spark job, and the RNG is seeded by epoch and shard, so task retries are deterministic.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from holdfast.functions.randomness import SEED
from holdfast.models.encoding import Encoding, SparseInputs
from holdfast.models.families import BATCH_NORM_EPSILON, Layer, Network, logistic
from holdfast.plans.shards import MIN_SHARDS, SHARD_ROWS, ShardedDataset
from holdfast.plans.tasks import matrix_to_list_array
from holdfast.schema import ID, LABEL

logger = logging.getLogger(__name__)

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_ADAM_EPSILON = 1e-8
_NORM_MOMENTUM = 0.1


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters.

    Tables of any size use parameter averaging, over at least ``min_shards`` shards of up to about ``shard_rows`` rows.
    """

    hidden: tuple[int, ...] = (128, 64)
    dropout: float = 0.3
    learning_rate: float = 1e-3
    weight_decay: float = 1e-4
    batch_size: int = 512
    max_epochs: int = 100
    halve_rate_after: int = 5
    stop_after: int = 10
    min_shards: int = MIN_SHARDS
    shard_rows: int = SHARD_ROWS
    seed: int = SEED


class EpochMetrics(NamedTuple):
    """The losses and learning rate for one epoch."""

    epoch: int
    train_loss: float
    validation_loss: float
    learning_rate: float


class _TrainingState(NamedTuple):
    """The flattened parameters of all layers, with Adam's moment estimates and step count."""

    values: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    steps: float


def fit_network(
    rows: DataFrame,
    is_validation: Column,
    encoding: Encoding,
    settings: NetworkSettings,
) -> tuple[Network, list[EpochMetrics]]:
    """Train a network and return the model with the lowest validation loss, along with per-epoch metrics.

    Falls back to the training loss if there are no validation rows.
    """
    widths = (len(encoding), *settings.hidden, 1)
    input_df = rows.select(
        ID, LABEL, is_validation.alias("is_validation"), *encoding.features
    )
    with ShardedDataset(
        input_df,
        settings.min_shards,
        settings.shard_rows,
        prepare=partial(_encode_rows, encoding),
    ) as shards:

        def validate_and_train(
            state: _TrainingState, epoch: int, rate: float
        ) -> tuple[float | None, _TrainingState, float]:
            """Compute the validation loss of ``state``, the next state and its training loss in a single pass."""
            aggregates = shards.total(
                partial(
                    _train_shard_epoch, state, encoding, widths, settings, epoch, rate
                )
            )
            (n_val, val_loss, n_train, train_loss), *weighted_sums = aggregates
            averaged_state = _TrainingState(
                *(total / n_train for total in weighted_sums)
            )
            return (
                (val_loss / n_val if n_val else None),
                averaged_state,
                train_loss / n_train,
            )

        rate, history = settings.learning_rate, []
        _, state, train_loss = validate_and_train(
            _initial_state(widths, settings.seed), 1, rate
        )
        best_state, best_loss, best_epoch, last_decay_epoch = state, math.inf, 0, 0
        for epoch in range(1, settings.max_epochs + 1):
            val_loss, *next_result = validate_and_train(state, epoch + 1, rate)
            loss = train_loss if val_loss is None else val_loss
            history.append(EpochMetrics(epoch, float(train_loss), float(loss), rate))
            logger.info("%s", history[-1])
            if loss < best_loss:
                best_state, best_loss, best_epoch = state, loss, epoch
            if epoch - best_epoch >= settings.stop_after:
                break
            if epoch - max(best_epoch, last_decay_epoch) > settings.halve_rate_after:
                rate, last_decay_epoch = rate / 2, epoch
                _, *next_result = validate_and_train(state, epoch + 1, rate)
            state, train_loss = next_result
    return (
        Network(
            encoding, _unflatten_layers(best_state.values.astype(np.float64), widths)
        ),
        history,
    )


def _parameter_shapes(widths: tuple[int, ...]) -> list[list[tuple[int, ...]]]:
    """Return the parameter shapes for each layer. The output layer has no batch normalisation."""
    *hidden, (last_inputs, outputs) = pairwise(widths)
    hidden_shapes = [[(units, inputs)] + [(units,)] * 5 for inputs, units in hidden]
    return [*hidden_shapes, [(outputs, last_inputs), (outputs,)] + [(0,)] * 4]


def _unflatten_layers(
    flat_params: np.ndarray, widths: tuple[int, ...]
) -> tuple[Layer, ...]:
    """Build layers whose arrays are views of the flat parameter vector."""
    layers, offset = [], 0
    for shapes in _parameter_shapes(widths):
        layer_params = []
        for shape in shapes:
            layer_params.append(
                flat_params[offset : offset + math.prod(shape)].reshape(shape)
            )
            offset += math.prod(shape)
        layers.append(Layer(*layer_params))
    return tuple(layers)


def _initial_state(widths: tuple[int, ...], seed: int) -> _TrainingState:
    params = np.zeros(
        sum(
            math.prod(shape) for shapes in _parameter_shapes(widths) for shape in shapes
        )
    )
    rng = np.random.default_rng(seed)
    for layer in _unflatten_layers(params, widths):
        bound = 1 / math.sqrt(layer.matrix.shape[1])
        layer.matrix[:] = rng.uniform(-bound, bound, layer.matrix.shape)
        layer.bias[:] = rng.uniform(-bound, bound, layer.bias.shape)
        layer.norm_var[:] = layer.norm_gain[:] = 1
    return _TrainingState(params, np.zeros_like(params), np.zeros_like(params), 0.0)


def _encode_rows(encoding: Encoding, rows: pa.Table) -> pa.Table:
    """Encode the features in compact form up front to avoid re-encoding them every epoch."""
    numeric, one_hot = encoding.compact(rows, np.float32)
    inputs = {
        "numbers": matrix_to_list_array(numeric.T),
        "hot": matrix_to_list_array(one_hot.T.astype(np.int32)),
    }
    return pa.table(
        {LABEL: rows[LABEL], "is_validation": rows["is_validation"], **inputs}
    )


def _train_shard_epoch(
    state: _TrainingState,
    encoding: Encoding,
    widths: tuple[int, ...],
    settings: NetworkSettings,
    epoch: int,
    rate: float,
    shard: int,
    rows: pa.Table,
) -> list[np.ndarray]:
    """Train one epoch on a shard. Return row counts and total losses, then the state weighted by training row count."""
    params, first_moment, second_moment = (
        array.astype(np.float32) for array in state[:3]
    )
    layers, steps = _unflatten_layers(params, widths), float(state.steps)
    is_validation = np.asarray(rows["is_validation"])
    initial_network = Network(encoding, layers)
    val_batches = _iter_batches(
        rows, np.flatnonzero(is_validation), encoding, settings.batch_size
    )
    val_loss = sum(
        _total_log_loss(initial_network.probability(inputs), labels)
        for inputs, labels in val_batches
    )

    decay = np.full_like(params, settings.weight_decay)
    for layer in _unflatten_layers(decay, widths):
        layer.norm_mean[:] = layer.norm_var[:] = 0

    rng = np.random.default_rng([settings.seed, epoch, shard])
    order = rng.permutation(np.flatnonzero(~is_validation))
    train_loss = 0.0
    for inputs, labels in _iter_batches(rows, order, encoding, settings.batch_size):
        gradient = decay * params
        train_loss += _backpropagate(
            layers,
            _unflatten_layers(gradient, widths),
            inputs,
            labels,
            settings.dropout,
            rng,
        )
        steps += 1
        first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
        scale = np.sqrt(second_moment / (1 - _SQUARE_DECAY**steps)) + _ADAM_EPSILON
        params -= rate / (1 - _MEAN_DECAY**steps) * first_moment / scale

    totals = np.array([is_validation.sum(), val_loss, len(order), train_loss])
    return [
        totals,
        *(
            np.asarray(x, dtype=np.float64) * len(order)
            for x in (params, first_moment, second_moment, steps)
        ),
    ]


def _iter_batches(
    rows: pa.Table, order: np.ndarray, encoding: Encoding, batch_size: int
) -> Iterator[tuple[SparseInputs, np.ndarray]]:
    """Yield mini-batches of inputs and labels from the encoded rows, in the given order."""
    labels = np.asarray(rows[LABEL], dtype=np.float32)
    numeric, one_hot = (
        np.asarray(pc.list_flatten(rows[name])).reshape(len(labels), -1)
        for name in ("numbers", "hot")
    )
    for start in range(0, len(order), batch_size):
        batch = order[start : start + batch_size]
        yield encoding.expand(
            numeric[batch].T, one_hot[batch].T, slice(start, start + len(batch))
        ), labels[batch]


def _backpropagate(
    layers: tuple[Layer, ...],
    gradients: tuple[Layer, ...],
    activations: SparseInputs | np.ndarray,
    labels: np.ndarray,
    dropout: float,
    rng: np.random.Generator,
) -> float:
    """Add a batch's mean-loss gradient to ``gradients``, update the running statistics and return its total loss."""
    n, forward_cache = len(labels), []
    for layer in layers[:-1]:
        linear = activations @ layer.matrix.T
        linear += layer.bias
        batch_mean = linear.mean(axis=0)
        centred = np.subtract(linear, batch_mean, out=linear)
        variance = np.einsum("ij,ij->j", centred, centred) / n
        if n > 1:
            layer.norm_mean[:] += _NORM_MOMENTUM * (batch_mean - layer.norm_mean)
            layer.norm_var[:] += _NORM_MOMENTUM * (
                variance * n / (n - 1) - layer.norm_var
            )
        inv_std = 1 / np.sqrt(variance + BATCH_NORM_EPSILON)
        normalised = np.multiply(centred, inv_std, out=centred)
        scaled = normalised * layer.norm_gain
        scaled += layer.norm_shift
        is_active = (scaled > 0) & (
            rng.random(scaled.shape, dtype=np.float32) >= dropout
        )
        relu_dropout_mask = is_active * scaled.dtype.type(1 / (1 - dropout))
        forward_cache.append((activations, normalised, inv_std, relu_dropout_mask))
        activations = np.multiply(scaled, relu_dropout_mask, out=scaled)

    probability = logistic(activations @ layers[-1].matrix[0] + layers[-1].bias)
    error = ((probability - labels) / n)[:, None]
    for layer_index in reversed(range(len(layers))):
        gradient = gradients[layer_index]
        if layer_index < len(forward_cache):
            activations, normalised, inv_std, relu_dropout_mask = forward_cache[
                layer_index
            ]
            error = np.dot(error, layers[layer_index + 1].matrix)
            error *= relu_dropout_mask
            shift_gradient = error.sum(axis=0)
            gain_gradient = np.einsum("ij,ij->j", error, normalised)
            gradient.norm_shift[:] += shift_gradient
            gradient.norm_gain[:] += gain_gradient
            error -= shift_gradient / n
            error -= np.multiply(normalised, gain_gradient / n, out=normalised)
            error *= layers[layer_index].norm_gain * inv_std
        gradient.matrix[:] += error.T @ activations
        gradient.bias[:] += error.sum(axis=0)
    return _total_log_loss(probability, labels)


def _total_log_loss(probability: np.ndarray, labels: np.ndarray) -> float:
    likelihood = np.where(labels > 0, probability, 1 - probability)
    return float(-np.log(np.maximum(likelihood, 1e-12), dtype=np.float64).sum())
