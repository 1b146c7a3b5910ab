"""Forward-backward recursions for a hidden Markov model, vectorized across sequences."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

from weirwatch.llm.arrays import lengths_to_segment_ids, concat_ranges

# Self-transitions dominate the initial model, so that states start out as topics or languages.
INITIAL_SELF_TRANSITION_PROB = 0.9
# Pseudocount added to every initial state and transition to avoid zero probabilities.
TRANSITION_PRIOR = 0.1


@dataclass(frozen=True)
class HiddenMarkov:
    """P(first state), P(next state | state) as rows, and P(symbol | state) as a row per symbol."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def around(cls, unigram: np.ndarray, states: int, seed: int) -> "HiddenMarkov":
        """Initialize a model whose emissions are random perturbations of unigram frequencies."""
        noise = np.random.default_rng(seed).gamma(1.0, size=(len(unigram), states))
        transition = (
            INITIAL_SELF_TRANSITION_PROB * np.eye(states)
            + (1 - INITIAL_SELF_TRANSITION_PROB) / states
        )
        emission = _normalize_counts(unigram[:, None] * (noise + 0.01), axis=0)
        return cls(np.full(states, 1 / states), transition, emission)

    @classmethod
    def from_counts(
        cls, counts: Mapping[str, np.ndarray], prior: np.ndarray
    ) -> "HiddenMarkov":
        """Run the Baum-Welch M-step. `prior` is added to each state's emission counts."""
        return cls(
            _normalize_counts(counts["initial"] + TRANSITION_PRIOR, axis=0),
            _normalize_counts(counts["transition"] + TRANSITION_PRIOR, axis=1),
            _normalize_counts(counts["emission"] + prior[:, None], axis=0),
        )

    def narrowed(self) -> "HiddenMarkov":
        """Cast the model to float32, which is precise enough for counting and twice as fast."""
        params = self.initial, self.transition, self.emission
        return HiddenMarkov(*(param.astype(np.float32) for param in params))

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        order = np.argsort(-np.diff(offsets))
        totals = np.zeros(len(order))
        for _, _, scale in self._forward(
            symbols, offsets[order], np.diff(offsets)[order]
        ):
            totals[: len(scale)] += np.log10(scale)
        return totals[np.argsort(order)]

    def expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Run the Baum-Welch E-step on one or more sequences, all of which must be non-empty."""
        order = np.argsort(-np.diff(offsets))
        steps = list(self._forward(symbols, offsets[order], np.diff(offsets)[order]))
        observations, alphas, scales = zip(*steps)
        pair_weights = np.zeros(self.transition.shape)
        transition_transposed = self.transition.T.copy()
        beta = np.ones_like(alphas[-1])
        for t in range(len(steps) - 1, 0, -1):
            weighted_beta = self.emission.take(observations[t], axis=0)
            weighted_beta[: len(beta)] *= beta
            weighted_beta /= scales[t][:, None]
            prev_alpha = alphas[t - 1][: len(weighted_beta)]
            pair_weights += prev_alpha.T @ weighted_beta
            beta = weighted_beta @ transition_transposed
            # Turn alpha into the smoothed posterior in place, conditioning on the whole sequence.
            prev_alpha *= beta

        all_observations = np.concatenate(observations).astype(np.intp)
        state_posteriors = np.concatenate([posterior.T for posterior in alphas], axis=1)
        emission_counts = [
            np.bincount(all_observations, row, len(self.emission))
            for row in state_posteriors
        ]
        return {
            "initial": alphas[0].sum(axis=0),
            "transition": pair_weights * self.transition,
            "emission": np.column_stack(emission_counts),
            "log10_likelihood": np.log10(np.concatenate(scales)).sum(dtype=float),
        }

    def _forward(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run the scaled forward algorithm over sequences sorted by descending length.

        At each time step, yields the symbols, state probabilities and scaling factors of the
        sequences still active. The scaling factor is P(symbol | all preceding symbols).
        """
        predicted = self.initial[None, :]
        ones = np.ones_like(self.initial)
        time_steps = np.arange(lengths.max(initial=0))
        for t, n_active in enumerate(np.searchsorted(-lengths, -time_steps).tolist()):
            observations = symbols[starts[:n_active] + t]
            alpha = self.emission.take(observations, axis=0)
            alpha *= predicted[:n_active]
            scale = alpha @ ones
            alpha /= scale[:, None]
            predicted = alpha @ self.transition
            yield observations, alpha, scale


def split_sequences(offsets: np.ndarray, max_length: int) -> np.ndarray:
    """Return the offsets after splitting each sequence into chunks of at most `max_length`."""
    chunk_counts = -(-np.diff(offsets) // max_length)
    starts = offsets[lengths_to_segment_ids(chunk_counts)] + max_length * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    return np.append(starts, offsets[-1])


def _normalize_counts(counts: np.ndarray, axis: int) -> np.ndarray:
    return counts / counts.sum(axis=axis, keepdims=True)
