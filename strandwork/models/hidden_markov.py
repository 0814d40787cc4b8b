"""A hidden Markov model with independent Bernoulli emissions, for sequences split into segments.

A small *transfer matrix* summarizes each segment's effect on the rest of its sequence. Multiplying
these gives every segment exact boundary messages, so results do not depend on the split points.
Computation is vectorized across all segments in a batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

PSEUDOCOUNT = 0.1


class Segments(NamedTuple):
    """A batch of binary observations, with ``marks`` indexed by segment, position and mark.

    ``seen`` is false at padding positions, which occur only in a sequence's last segment.
    """

    marks: np.ndarray
    seen: np.ndarray


class BoundaryMessages(NamedTuple):
    """Forward and backward messages from the rest of the sequence, indexed by segment and state.

    ``prior`` is the state distribution at the first position, given all earlier observations.
    ``onward`` is proportional to the likelihood of all later observations, given the next state;
    a row of zeros indicates the end of the sequence.
    """

    prior: np.ndarray
    onward: np.ndarray


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM defined by its initial state, transition and per-mark emission probabilities."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HiddenMarkovModel:
        """Estimate a model from summed ``expected_counts`` (the M-step)."""
        num_states = len(counts)
        transition_counts = counts[:, :num_states]
        emission_counts = counts[:, num_states:-2]
        state_counts = counts[:, -2]
        emissions = (emission_counts + PSEUDOCOUNT) / (
            state_counts[:, None] + 2 * PSEUDOCOUNT
        )
        return cls(
            _normalize(state_counts + PSEUDOCOUNT),
            _normalize(transition_counts + PSEUDOCOUNT),
            emissions,
        )

    @property
    def counts_shape(self) -> tuple[int, int]:
        num_states, num_marks = self.emissions.shape
        return num_states, num_states + num_marks + 2

    def transfers(self, segments: Segments) -> np.ndarray:
        """Return each segment's transfer matrix, proportional to P(marks, next state | first state)."""
        likelihood, _ = self._likelihoods(segments)
        transfer = np.eye(len(self.initial))
        for pos in range(likelihood.shape[1]):
            transfer = (transfer * likelihood[:, None, pos]) @ self.transitions
            transfer /= transfer.sum(axis=(1, 2), keepdims=True)
        return transfer

    def surroundings(self, transfers: np.ndarray) -> BoundaryMessages:
        """Compute boundary messages from all transfer matrices of one sequence, given in order."""
        forward = [self.initial]
        backward = [np.ones(len(self.initial))]
        for prev_transfer, next_transfer in zip(
            transfers[:-1], transfers[:0:-1], strict=True
        ):
            forward.append(_normalize(forward[-1] @ prev_transfer))
            backward.append(_normalize(next_transfer @ backward[-1]))
        backward[0] *= 0
        return BoundaryMessages(np.array(forward), np.array(backward[::-1]))

    def expected_counts(
        self, segments: Segments, messages: BoundaryMessages
    ) -> np.ndarray:
        """Return each state's expected transition, emission and occupancy counts (the E-step).

        The last column sums to the segments' contribution to the log-likelihood.
        """
        posterior, transition_counts, log_likelihood = self._forward_backward(
            segments, messages
        )
        occupancy = posterior[segments.seen]
        emission_counts = occupancy.T @ segments.marks[segments.seen]
        log_likelihood_terms = np.full(
            len(transition_counts), log_likelihood / len(transition_counts)
        )
        return np.column_stack(
            [
                transition_counts,
                emission_counts,
                occupancy.sum(axis=0),
                log_likelihood_terms,
            ]
        )

    def posterior(self, segments: Segments, messages: BoundaryMessages) -> np.ndarray:
        """Return posterior probabilities, indexed by segment, position and state."""
        return self._forward_backward(segments, messages)[0]

    def _likelihoods(self, segments: Segments) -> tuple[np.ndarray, float]:
        """Return emission likelihoods divided by each position's maximum, and the summed log maxima."""
        log_absent = np.log1p(-self.emissions)
        log_probs = segments.marks @ (
            np.log(self.emissions) - log_absent
        ).T + log_absent.sum(axis=1)
        log_probs[~segments.seen] = 0
        max_log_probs = log_probs.max(axis=2, keepdims=True)
        return np.exp(log_probs - max_log_probs), max_log_probs.sum()

    def _forward_backward(
        self, segments: Segments, messages: BoundaryMessages
    ) -> tuple[np.ndarray, np.ndarray, float]:
        likelihood, log_factor = self._likelihoods(segments)
        forward = np.empty_like(likelihood)
        scale = np.empty((*segments.seen.shape, 1))
        positions = range(likelihood.shape[1])
        prior = messages.prior
        for pos in positions:
            joint = prior * likelihood[:, pos]
            scale[:, pos] = joint.sum(axis=1, keepdims=True)
            forward[:, pos] = joint / scale[:, pos]
            prior = forward[:, pos] @ self.transitions

        # Each message is the scaled likelihood of all later marks, given the next position's state.
        has_next_segment = messages.onward.any(axis=1, keepdims=True)
        next_message = np.where(has_next_segment, messages.onward, 1)
        next_message /= (prior * next_message).sum(axis=1, keepdims=True)
        backward = np.empty_like(likelihood)
        next_messages = np.empty_like(likelihood)
        for pos in reversed(positions):
            next_messages[:, pos], backward[:, pos] = (
                next_message,
                next_message @ self.transitions.T,
            )
            next_message = likelihood[:, pos] / scale[:, pos] * backward[:, pos]

        has_transition = np.hstack([segments.seen[:, 1:], has_next_segment])
        transition_counts = self.transitions * (
            forward[has_transition].T @ next_messages[has_transition]
        )
        return (
            forward * backward,
            transition_counts,
            float(np.log(scale).sum() + log_factor),
        )


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
