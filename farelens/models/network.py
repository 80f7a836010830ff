"""A small neural network regressor (MLlib has none), trained by parameter averaging.

In each epoch, Adam starts from the shared parameters and runs independently on each shuffled partition.
Spark then averages the results by total partition weight. An epoch is one pass over all rows.

NumPy call overhead dominates small mini-batch steps, so on large tables each task vectorises training across several
partitions ("lanes"), each with its own parameters. The first axis of the task's arrays indexes these lanes.
"""

import math
import sys
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.models.base import FareModel, is_validation_row
from farelens.models.specs import SEED, ModelSpec
from farelens.operators.array_sums import Blocks, count_wide_columns, repeated_sums
from farelens.operators.distributions import with_cumulative_counts, percentile
from farelens.operators.scaling import Scaler
from farelens.schema import ROW_ID, TARGET
from farelens.scratch import checkpoint

# Pickle this module's NumPy functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scale inputs by this percentile range so that a few outlier distances don't compress the valid ones.
SPAN_PERCENTILES = (0.001, 0.999)
ADAM_DECAYS = (0.9, 0.999)
# With `early_stopping`, training stops after this many consecutive epochs without improvement on the validation set.
EARLY_STOPPING_PATIENCE = 2
# Approximate maximum number of partitions per task.
MAX_LANES = 8
# Each activation function and its derivative, expressed in terms of the activation's output.
ACTIVATIONS = {
    "relu": (lambda x: np.maximum(x, 0), lambda output: output > 0),
    "tanh": (np.tanh, lambda output: 1 - output**2),
}

Shuffle = Callable[[DataFrame], DataFrame]


def _normalise(inputs: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Centre, scale and apply arcsinh, which is near-linear for typical values and compresses outliers monotonically."""
    median, scale = scales
    return np.arcsinh((inputs - median) / scale)


def _unflatten_layers(
    parameters: np.ndarray, widths: Sequence[int]
) -> list[np.ndarray]:
    """Return one matrix view of the flat parameters per layer, with the biases in the last row."""
    shapes = [(n_in + 1, n_out) for n_in, n_out in pairwise(widths)]
    parts = np.split(
        parameters,
        np.cumsum([n_rows * n_cols for n_rows, n_cols in shapes])[:-1],
        axis=-1,
    )
    return [
        part.reshape(*part.shape[:-1], *shape) for part, shape in zip(parts, shapes)
    ]


def _forward_pass(
    layers: Sequence[np.ndarray], activation: str, inputs: np.ndarray
) -> list[np.ndarray]:
    activations = [inputs]
    for depth, layer in enumerate(layers, 1):
        pre_activation = activations[-1] @ layer[..., :-1, :]
        pre_activation += layer[..., -1:, :]
        activations.append(
            pre_activation
            if depth == len(layers)
            else ACTIVATIONS[activation][0](pre_activation)
        )
    return activations


def _backpropagate(
    layers: Sequence[np.ndarray],
    activation: str,
    layer_inputs: Sequence[np.ndarray],
    delta: np.ndarray,
    layer_grads: Sequence[np.ndarray],
) -> None:
    """Fill `layer_grads` in place, given each layer's inputs and `delta`, the loss gradient at the outputs."""
    for depth in reversed(range(len(layers))):
        np.matmul(layer_inputs[depth].mT, delta, out=layer_grads[depth][:, :-1])
        np.add.reduce(delta, axis=1, out=layer_grads[depth][:, -1])
        if depth:
            transposed_weights = layers[depth][:, :-1].mT
            delta = (
                delta * transposed_weights
                if delta.shape[-1] == 1
                else delta @ transposed_weights
            )
            delta *= ACTIVATIONS[activation][1](layer_inputs[depth])


def _adam_step(
    parameters: np.ndarray,
    moment1: np.ndarray,
    moment2: np.ndarray,
    gradient: np.ndarray,
    lr: float,
    step: int,
) -> None:
    """Apply one Adam step, updating the parameters and both moment estimates in place."""
    beta1, beta2 = ADAM_DECAYS
    moment1 *= beta1
    moment1 += (1 - beta1) * gradient
    moment2 *= beta2
    moment2 += (1 - beta2) * (gradient * gradient)
    denominator = np.sqrt(moment2 / (1 - beta2**step))
    denominator += 1e-8
    # The first moment's bias correction reaches exactly 1 after a few hundred steps.
    bias_correction = 1 - beta1**step
    update = lr * (moment1 if bias_correction == 1 else moment1 / bias_correction)
    update /= denominator
    parameters -= update


def _stack_lane_blocks(blocks: Blocks) -> Iterator[tuple[list[int], np.ndarray]]:
    """Stack consecutive blocks from different lanes whose current and previous block lengths all match."""
    block_lengths, pending = defaultdict(list), {}
    for lane, block in blocks:
        if pending and block_lengths[min(pending)] != [
            *block_lengths[lane],
            len(block),
        ]:
            yield list(pending), np.stack(list(pending.values()))
            pending = {}
        pending[lane] = block
        block_lengths[lane].append(len(block))
    if pending:
        yield list(pending), np.stack(list(pending.values()))


def _get_layer_widths(spec: ModelSpec, features: Sequence[str]) -> tuple[int, ...]:
    return (len(features), *spec["nn_hidden_layers"], 1)


@dataclass(frozen=True, eq=False)
class NetworkModel(FareModel):
    """Feed-forward neural network. `scales` holds each feature's median and scale."""

    scales: np.ndarray
    parameters: np.ndarray

    def predict(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        layers = _unflatten_layers(
            self.parameters, _get_layer_widths(self.spec, self.features)
        )
        scales = self.scales
        activation = self.spec["nn_activation"]

        @F.pandas_udf("double")
        def forward(inputs: pd.DataFrame) -> pd.Series:
            return pd.Series(
                _forward_pass(
                    layers, activation, _normalise(inputs.to_numpy(float), scales)
                )[-1][:, 0]
            )

        return df.withColumn(output_col, forward(F.struct(*self.features)))

    def importances(self) -> None:
        return None

    def export(self, model_dir: str) -> dict:
        return {"scales": self.scales.tolist(), "parameters": self.parameters.tolist()}

    @classmethod
    def restore(
        cls,
        spec: ModelSpec,
        features: tuple[str, ...],
        parameters: dict,
        model_dir: str,
    ) -> "NetworkModel":
        return cls(
            spec,
            features,
            np.array(parameters["scales"]),
            np.array(parameters["parameters"]),
        )


def _compute_input_scales(df: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Return each feature's median and half its percentile range, or a scale of 1 for rare flags and constants."""
    low, high = SPAN_PERCENTILES
    counts_df = with_cumulative_counts(count_wide_columns(df, features), ["position"])
    percentile_rows = (
        counts_df.groupBy("position").agg(*map(percentile, (low, 0.5, high))).collect()
    )
    _, lower, median, upper = np.array(sorted(percentile_rows)).T
    return np.array([median, np.where(lower < upper, (upper - lower) / 2, 1.0)])


def _choose_task_count(shuffled_df: DataFrame) -> int:
    """Return the smallest multiple of the default parallelism that covers all partitions at `MAX_LANES` per task."""
    parallelism = shuffled_df.sparkSession.sparkContext.defaultParallelism
    return parallelism * math.ceil(
        shuffled_df.rdd.getNumPartitions() / (parallelism * MAX_LANES)
    )


def _train_epochs(
    spec: ModelSpec,
    df: DataFrame,
    shuffle: Shuffle,
    features: Sequence[str],
    weight: str,
) -> Iterator[NetworkModel]:
    """Train the network, yielding the model after each epoch."""
    widths = _get_layer_widths(spec, features)
    epochs = spec["nn_epochs"]
    # Percentiles are independent of partitioning and row order, but floating-point rounding in the target mean is not.
    target_df = shuffle(df.select(ROW_ID, TARGET))
    scales = _compute_input_scales(df, features)
    target_scaler = Scaler.fit(target_df, [TARGET])
    target_mean = target_scaler.means[TARGET]
    target_scale = target_scaler.scales[TARGET]
    batch_size = spec["nn_batch_size"]
    activation = spec["nn_activation"]

    def standardise(block: np.ndarray) -> np.ndarray:
        targets = (block[:, -2] - target_mean) / target_scale
        return np.column_stack(
            [_normalise(block[:, :-2], scales), targets, block[:, -1]]
        )

    def train_partitions(
        shared_params: np.ndarray, lr: float, blocks: Blocks
    ) -> Blocks:
        """Minimise half the weighted mean squared error with mini-batch Adam."""
        states = defaultdict(
            lambda: np.vstack([shared_params, np.zeros((2, len(shared_params)))])
        )
        steps, total_weights = Counter(), Counter()
        for lanes, block in _stack_lane_blocks(blocks):
            inputs, targets, weights = map(
                np.ascontiguousarray, np.split(block, [-2, -1], axis=-1)
            )
            local_params, moment1, moment2 = state = np.stack(
                [states[lane] for lane in lanes], axis=1
            )
            gradient = np.zeros_like(local_params)
            step = steps[lanes[0]]
            layers = _unflatten_layers(local_params, widths)
            layer_grads = _unflatten_layers(gradient, widths)
            for offset in range(0, block.shape[1], batch_size):
                batch = np.s_[:, offset : offset + batch_size]
                step = step + 1
                *layer_inputs, outputs = _forward_pass(
                    layers, activation, inputs[batch]
                )
                delta = (
                    (outputs - targets[batch])
                    * weights[batch]
                    / weights[batch].sum(axis=1, keepdims=True)
                )
                _backpropagate(layers, activation, layer_inputs, delta, layer_grads)
                _adam_step(local_params, moment1, moment2, gradient, lr, step)
            for index, lane in enumerate(lanes):
                states[lane], steps[lane] = state[:, index], step
                total_weights[lane] += weights[index].sum()
        for lane, (local_params, *_) in states.items():
            yield 0, np.append(local_params, 1.0) * total_weights[lane]

    rng = np.random.default_rng(SEED)
    initial_params = [
        rng.normal(0, n_in**-0.5 / 2, (n_in + 1) * n_out)
        for n_in, n_out in pairwise(widths)
    ]
    parameters = np.concatenate(initial_params)
    columns = [*features, TARGET, weight]
    partition_id = F.spark_partition_id()
    with repeated_sums(
        shuffle(df), columns, standardise, partition_id, _choose_task_count(target_df)
    ) as aggregate:
        for epoch in range(epochs):
            sums = aggregate(
                partial(
                    train_partitions,
                    parameters,
                    spec["nn_learning_rate"] * (1 - epoch / epochs),
                )
            )[0]
            parameters = sums[:-1] / sums[-1]
            # The network is trained on the standardised target; invert that scaling in the output layer to predict dollars.
            rescaled_params = parameters.copy()
            output_layer = _unflatten_layers(rescaled_params, widths)[-1]
            output_layer *= target_scale
            output_layer[-1] += target_mean
            yield NetworkModel(spec, tuple(features), scales, rescaled_params)


def fit_network(
    spec: ModelSpec,
    df: DataFrame,
    shuffle: Shuffle,
    features: Sequence[str],
    weight: str,
) -> NetworkModel:
    """Fit a neural network. `shuffle` must randomise rows across and within partitions based only on their IDs."""
    if not spec["early_stopping"]:
        *_, model = _train_epochs(spec, df, shuffle, features, weight)
        return model
    is_validation = is_validation_row(df)
    best_model = None
    best_rmse = math.inf
    best_epoch = 0
    validation_df = checkpoint(shuffle(df.where(is_validation)))
    for epoch, model in enumerate(
        _train_epochs(spec, df.where(~is_validation), shuffle, features, weight)
    ):
        if (rmse := model.score(validation_df).rmse) < best_rmse or best_model is None:
            best_model = model
            best_rmse = rmse
            best_epoch = epoch
        elif epoch - best_epoch >= EARLY_STOPPING_PATIENCE:
            break
    return best_model
