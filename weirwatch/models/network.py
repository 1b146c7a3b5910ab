"""Neural network inference from layer weights or an exported ONNX graph."""

from abc import abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import SparkSession

from weirwatch.defaults import DECISION_THRESHOLD
from weirwatch.models.base import MatrixModel, Predictions, warn_if_incomplete
from weirwatch.models.graph_export import build_dense_graph
from weirwatch.models.numerics import sigmoid, slice_rows
from weirwatch.models.scaler import Scaler, read_exported_files
from weirwatch.record import Sensors
from weirwatch.sources.files import HadoopFileSystem
from weirwatch.sources.small import collect_as_arrow, create_small_dataframe
from weirwatch.sources.tables import NETWORK_UNITS

GRAPH_FILE = "network.onnx"
NULL_FILL = 0.0
NORM_EPSILON = 0.001
MAX_UNITS = 8_192

_IDENTITY_NORM_PARAMS = {
    "gamma": 1,
    "beta": 0,
    "moving_mean": 0,
    "moving_var": 1 - NORM_EPSILON,
}


class BatchNorm(NamedTuple):
    """Batch normalisation parameters for a layer's outputs. Each array has one value per unit."""

    gamma: np.ndarray
    beta: np.ndarray
    moving_mean: np.ndarray
    moving_var: np.ndarray


class DenseLayer(NamedTuple):
    """A dense layer whose `weights` have shape (inputs, units)."""

    weights: np.ndarray
    bias: np.ndarray
    norm: BatchNorm | None = None


class ScaledNetwork(MatrixModel):
    """Base class for networks that take standardised inputs.

    Nulls are filled before scaling. A NaN or infinite input yields no probability and no alarm.
    """

    scaler: Scaler

    @property
    def sensors(self) -> Sensors:
        return self.scaler.sensors

    def with_inputs(self, null_value: float, epsilon: float) -> Self:
        """Return a copy of the network with the given null fill value and scaler epsilon."""
        return replace(
            self, scaler=replace(self.scaler, epsilon=epsilon), null_value=null_value
        )

    def judge(self, features: np.ndarray) -> Predictions:
        inputs = self.scaler.inputs(features)
        is_finite = np.isfinite(inputs).all(axis=1)
        probability = np.full(len(inputs), np.nan)
        if is_finite.any():
            probability[is_finite] = np.concatenate(
                list(map(self._run, slice_rows(inputs[is_finite])))
            )
        return Predictions(probability, probability >= DECISION_THRESHOLD)

    @abstractmethod
    def _run(self, inputs: np.ndarray) -> np.ndarray:
        """Return the probability for each row of scaled, finite inputs."""


@dataclass(eq=False)
class Network(ScaledNetwork):
    """A feed-forward network with ReLU hidden layers and a single sigmoid output.

    Each hidden layer is optionally followed by batch normalisation.
    """

    layers: Sequence[DenseLayer]
    scaler: Scaler
    null_value: float = NULL_FILL

    def __post_init__(self):
        input_dims = [layer.weights.shape[0] for layer in self.layers]
        output_dims = [layer.weights.shape[1] for layer in self.layers]
        num_features = len(self.sensors.declared)
        if [*input_dims, 1] != [num_features, *output_dims]:
            raise ValueError(
                f"Layers of {input_dims} inputs and {output_dims} units don't lead from "
                f"{num_features} features to one output."
            )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Network":
        """Load the unit table and scaler, validating their dimensions against the features.

        If a layer's batch normalisation parameters are incomplete, warn and fill the missing ones
        with identity values.
        """
        units_pdf = collect_as_arrow(
            NETWORK_UNITS.read(spark, folder), MAX_UNITS
        ).to_pandas()
        layers = []
        for _, layer in units_pdf.sort_values("unit_no").groupby("layer_no"):
            weights = np.stack(layer["weights"].to_list(), axis=1).astype(float)
            norm_params = layer[list(BatchNorm._fields)].astype(float)
            norm = None
            if norm_params.notna().any(axis=None):
                warn_if_incomplete("network", norm_params.isna().to_numpy().sum())
                norm = BatchNorm(
                    *norm_params.fillna(_IDENTITY_NORM_PARAMS).to_numpy().T
                )
            layers.append(DenseLayer(weights, layer["bias"].to_numpy(float), norm))
        return cls(layers, Scaler.read(spark, folder))

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the unit table, ONNX graph and scaler so either network detector can load them."""
        units_df = create_small_dataframe(spark, self._units(), NETWORK_UNITS.schema)
        units_df.coalesce(1).write.parquet(NETWORK_UNITS.path(folder))
        NetworkGraph(build_dense_graph(self._dense), self.scaler).write(spark, folder)

    def last_hidden(self, inputs: np.ndarray) -> np.ndarray:
        """Return the activations of the last hidden layer for scaled inputs."""
        for weights, bias in self._dense[:-1]:
            inputs = inputs @ weights
            inputs += bias
            np.maximum(inputs, 0, out=inputs)
        return inputs

    def margin(self, inputs: np.ndarray) -> np.ndarray:
        """Return the logits (pre-sigmoid outputs) for scaled inputs."""
        weights, bias = self._dense[-1]
        return (self.last_hidden(inputs) @ weights + bias)[:, 0]

    def _run(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self.margin(inputs))

    @cached_property
    def _dense(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per-layer (weights, bias), with each batch normalisation folded into the next layer."""
        folded_layers, norm = [], None
        for weights, bias, next_norm in self.layers:
            if norm:
                scale = norm.gamma / np.sqrt(norm.moving_var + NORM_EPSILON)
                bias = bias + (norm.beta - scale * norm.moving_mean) @ weights
                weights = scale[:, None] * weights
            folded_layers.append((weights, bias))
            norm = next_norm
        return folded_layers

    def _units(self) -> Iterator[tuple]:
        for layer_no, (weights, bias, norm) in enumerate(self.layers, start=1):
            for unit in range(len(bias)):
                unit_params = [float(values[unit]) for values in (bias, *(norm or ()))]
                yield layer_no, unit + 1, weights[:, unit].tolist(), *unit_params


@dataclass(eq=False)
class NetworkGraph(ScaledNetwork):
    """An ONNX graph that maps scaled floats to a probability. Executors need `onnxruntime`."""

    graph: bytes
    scaler: Scaler
    null_value: float = NULL_FILL

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "NetworkGraph":
        """Load the graph and scaler, validating their dimensions against the features."""
        [graph], scaler = read_exported_files(spark, folder, GRAPH_FILE), Scaler.read(
            spark, folder
        )
        if _create_inference_session(graph).get_inputs()[0].shape[1:] != [
            len(scaler.means)
        ]:
            raise ValueError(
                f"The graph in {folder} doesn't take {len(scaler.means)} features."
            )
        return cls(graph, scaler)

    def write(self, spark: SparkSession, folder: str) -> None:
        HadoopFileSystem(spark).create(f"{folder}/{GRAPH_FILE}", self.graph)
        self.scaler.write(spark, folder)

    def _run(self, inputs: np.ndarray) -> np.ndarray:
        return self._session.run(None, {self._session.get_inputs()[0].name: inputs})[
            0
        ].ravel()

    @cached_property
    def _session(self):
        return _create_inference_session(self.graph)

    def __getstate__(self) -> dict:
        """Exclude the native inference session from pickling; each task creates its own."""
        return {
            "graph": self.graph,
            "scaler": self.scaler,
            "null_value": self.null_value,
        }


def _create_inference_session(graph: bytes):
    import onnxruntime

    options = onnxruntime.SessionOptions()
    # Use a single thread, since Spark already runs one task per core.
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    return onnxruntime.InferenceSession(
        graph, options, providers=["CPUExecutionProvider"]
    )
