"""Fine-tune a network on new records by refitting only its output unit.

This is logistic regression on the last hidden layer, with L2 regularisation towards the saved
weights, which Spark ML doesn't support. With only a few dozen weights, one pass over the data can
aggregate both the gradient and the full Hessian, so Newton's method needs about ten passes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weirwatch.models.network import DenseLayer, Network
from weirwatch.models.numerics import log_loss, to_matrix, sigmoid, slice_rows
from weirwatch.operators.tallies import Sums, sum_partition_arrays
from weirwatch.record import FIELDS

L2_PENALTY = 0.005
MAX_ITERATIONS = 300
# Stop once the predicted relative decrease in the objective falls below this value. It must be
# this small because high curvature near a sensor spike causes the decrease to be underestimated.
TOLERANCE = 1e-12


def refit_output_unit(
    records_df: DataFrame, network: Network, l2_penalty: float = L2_PENALTY
) -> tuple[Network, float]:
    """Refit the output unit on valid records and return the new network and final objective value.

    The objective is the mean log loss plus `l2_penalty` times the squared change in the unit's bias
    and weights. Every pass rescans `records_df`, so it should be a materialised table.
    """
    if network.layers[-2].norm:
        raise ValueError(
            "The output unit must follow a layer without batch normalisation."
        )
    solution, loss = _minimise(
        Objective(records_df.select(*FIELDS), network, l2_penalty)
    )
    output_layer = DenseLayer(solution[1:, None], solution[:1])
    return Network([*network.layers[:-1], output_layer], network.scaler), loss


def get_output_weights(network: Network) -> np.ndarray:
    """Return the output unit's bias followed by its weights as a single vector."""
    return np.r_[network.layers[-1].bias, network.layers[-1].weights[:, 0]]


@dataclass(frozen=True)
class Objective:
    """The regularised log loss that `refit_output_unit` minimises.

    `stiffness` is the L2 penalty coefficient. Each method makes one pass over the examples.
    """

    examples: DataFrame
    network: Network
    stiffness: float

    def with_derivatives(
        self, weights: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the objective value, gradient and Hessian at `weights` (bias first)."""

        def compute_sums(inputs: np.ndarray, labels: np.ndarray) -> Sums:
            margin = inputs @ weights
            return {
                "loss": log_loss(margin, labels).sum(),
                "gradient": (sigmoid(margin) - labels) @ inputs,
                "hessian": (inputs.T * sigmoid(margin) * sigmoid(-margin)) @ inputs,
            }

        dim = len(weights)
        delta = weights - get_output_weights(self.network)
        means = self._means(compute_sums, loss=(), gradient=(dim,), hessian=(dim, dim))
        return (
            float(means["loss"] + self.stiffness * delta @ delta),
            means["gradient"] + 2 * self.stiffness * delta,
            means["hessian"] + 2 * self.stiffness * np.eye(dim),
        )

    def at_each(self, candidates: np.ndarray) -> np.ndarray:
        """Evaluate the objective for each row of `candidates` (a bias followed by weights)."""

        def compute_sums(inputs: np.ndarray, labels: np.ndarray) -> Sums:
            return {"loss": log_loss(candidates @ inputs.T, labels).sum(axis=1)}

        deltas = candidates - get_output_weights(self.network)
        losses = self._means(compute_sums, loss=(len(candidates),))["loss"]
        return losses + self.stiffness * (deltas**2).sum(axis=1)

    def _means(
        self,
        compute_sums: Callable[[np.ndarray, np.ndarray], Sums],
        **shapes: tuple[int, ...],
    ) -> Sums:
        network = self.network

        def iter_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Sums]:
            for batch in batches:
                for rows in slice_rows(to_matrix(batch.columns)):
                    hidden = network.last_hidden(network.scaler.inputs(rows[:, :-1]))
                    inputs = np.column_stack([np.ones(len(rows)), hidden])
                    # Skip rows that overflow float32, since the network can't score them.
                    is_finite = np.isfinite(inputs).all(axis=1)
                    yield {
                        "rows": is_finite.sum(),
                        **compute_sums(inputs[is_finite], rows[is_finite, -1]),
                    }

        totals = sum_partition_arrays(
            self.examples, iter_partial_sums, rows=(), **shapes
        )
        return {name: totals[name] / max(totals["rows"], 1) for name in shapes}


def _minimise(objective: Objective) -> tuple[np.ndarray, float]:
    """Run Newton's method from the saved weights and return the best weights and their loss."""
    weights = get_output_weights(objective.network)
    step = np.zeros_like(weights)
    best_loss = np.inf
    used_line_search = False
    for _ in range(MAX_ITERATIONS):
        loss, gradient, hessian = objective.with_derivatives(weights + step)
        if loss < best_loss:
            weights = weights + step
            best_loss = loss
            used_line_search = False
            # A small damping term keeps the Hessian invertible when a few huge values dominate it.
            step = -np.linalg.solve(
                hessian + np.diag(1e-14 * hessian.diagonal()), gradient
            )
            if -gradient @ step <= TOLERANCE * best_loss:
                return weights, best_loss
        elif used_line_search:
            # The line search found no improvement, so the limit of numerical precision is reached.
            return weights, best_loss
        else:
            step = _line_search(objective, weights, step)
            used_line_search = True
    raise ArithmeticError(f"The fit has not converged after {MAX_ITERATIONS} steps.")


def _line_search(
    objective: Objective, weights: np.ndarray, step: np.ndarray
) -> np.ndarray:
    """Rescale a step that overshot, using the best step size from three successively finer grids.

    A sensor spike creates a sharp kink in the loss. Step halving would only approach it slowly,
    whereas landing on the kink lets the next Hessian capture its curvature.
    """
    min_step_size, max_step_size = 1e-24, 1.0
    for _ in range(3):
        step_sizes = np.geomspace(min_step_size, max_step_size, 128)
        best_index = np.argmin(objective.at_each(weights + np.outer(step_sizes, step)))
        min_step_size, max_step_size = step_sizes.take(
            [best_index - 1, best_index + 1], mode="clip"
        )
    return step_sizes[best_index] * step
