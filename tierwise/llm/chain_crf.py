"""Batched forward-backward for a linear-chain CRF (Lafferty, McCallum and Pereira, 2001)."""

from dataclasses import dataclass

import numpy as np

_LANE_STEPS = 48
_CONVERGENCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Posterior:
    """Forward and backward messages for all positions, each of shape (labels, positions)."""

    potentials: np.ndarray
    from_left: np.ndarray
    from_right: np.ndarray
    moves: np.ndarray
    opens: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        joint = self.from_left * self.potentials * self.from_right
        return joint / joint.sum(axis=0)

    def expected_moves(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        next_positions = np.flatnonzero(~self.opens)
        forward = (self.from_left * self.potentials)[:, next_positions - 1]
        backward = (self.from_right * self.potentials)[:, next_positions]
        normalizers = (self.moves.T @ forward * backward).sum(axis=0)
        return (forward / normalizers) @ backward.T * self.moves


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> Posterior:
    """Run forward-backward on concatenated sequences; ``is_start`` marks their first positions.

    ``emissions[label, position]`` and ``transitions[label, next label]`` are log potentials.
    """
    potentials = np.exp(emissions - emissions.max(axis=0))
    transition_matrix = np.exp(transitions - transitions.max()).astype(potentials.dtype)
    is_end = np.roll(is_start, -1)
    forward = _propagate_messages(potentials, transition_matrix, is_start)
    backward = _propagate_messages(
        potentials[:, ::-1], transition_matrix.T, is_end[::-1]
    )[:, ::-1]
    return Posterior(potentials, forward, backward, transition_matrix, is_start)


def _propagate_messages(
    potentials: np.ndarray, transition_matrix: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the message into each position from all earlier positions in its sequence.

    Positions are split into fixed-length chunks (lanes) that are processed together, so one very
    long sequence is as fast as many short ones. Each lane starts from a uniform message and is
    recomputed until its incoming message converges to the previous lane's outgoing message.
    """
    num_labels, num_positions = potentials.shape
    num_lanes = -(-num_positions // _LANE_STEPS)
    padding = (0, num_lanes * _LANE_STEPS - num_positions)
    step_potentials = np.pad(potentials, ((0, 0), padding), constant_values=1)
    step_potentials = np.ascontiguousarray(
        step_potentials.reshape(num_labels, num_lanes, _LANE_STEPS).transpose(2, 0, 1)
    )
    reset_mask = np.pad(is_start, padding).reshape(num_lanes, _LANE_STEPS).T

    messages = np.empty_like(step_potentials)
    incoming = np.ones((num_labels, num_lanes), potentials.dtype)
    outgoing = np.ones_like(incoming)
    stale_lanes = np.arange(num_lanes)
    while len(stale_lanes):
        active_lanes = slice(None) if 2 * len(stale_lanes) > num_lanes else stale_lanes
        message = incoming[:, active_lanes]
        for step in range(_LANE_STEPS):
            message = np.where(reset_mask[step][active_lanes], 1, message)
            messages[step][:, active_lanes] = message
            message = transition_matrix.T @ (
                message * step_potentials[step][:, active_lanes]
            )
            message /= message.sum(axis=0)
        outgoing[:, active_lanes] = message
        relative_error = np.abs(outgoing[:, :-1] / incoming[:, 1:] - 1).max(axis=0)
        stale_lanes = np.flatnonzero(relative_error > _CONVERGENCE_TOLERANCE) + 1
        incoming[:, stale_lanes] = outgoing[:, stale_lanes - 1]
    return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_positions]
