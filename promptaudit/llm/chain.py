"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

import numpy as np

_LANE_STEPS = 64


class Posterior:
    """Posterior distribution over the labelings of concatenated sequences.

    `scores` has a row per position and a column per label, `transitions[a, b]` scores label `b`
    after label `a`, and `is_start` marks the first position of each sequence.
    """

    def __init__(
        self, scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
    ):
        self._opens = is_start
        self._steps = np.exp(transitions - transitions.max())
        emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        is_end = np.roll(is_start, -1)
        backward = _forward_messages(emissions[::-1], self._steps.T, is_end[::-1])[::-1]
        self._up_to = _forward_messages(emissions, self._steps, is_start) * emissions
        self._from_on = backward * emissions
        joint = self._up_to * backward
        self.marginals: np.ndarray = joint / joint.sum(axis=1, keepdims=True)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        positions = np.flatnonzero(~self._opens)
        forward = self._up_to[positions - 1]
        backward = self._from_on[positions]
        normalizers = (forward @ self._steps * backward).sum(axis=1, keepdims=True)
        return self._steps * ((forward / normalizers).T @ backward)


def _forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position from the earlier positions in its sequence.

    Positions are split into fixed-size lanes and vectorized across lanes to avoid a long Python
    loop on long texts. Each lane passes its last message to the next, repeating until these
    boundary messages converge. Pass n makes lane n exact, but two passes usually suffice because
    the influence of distant positions decays.
    """
    num_positions, num_labels = emissions.shape
    num_lanes = num_positions // _LANE_STEPS + 1
    padding = num_lanes * _LANE_STEPS - num_positions
    emissions = np.pad(emissions, ((0, padding), (0, 0)), constant_values=1)
    emissions = (
        emissions.reshape(num_lanes, _LANE_STEPS, num_labels).transpose(1, 2, 0).copy()
    )
    is_start = np.pad(is_start, (0, padding)).reshape(num_lanes, _LANE_STEPS).T.copy()

    messages = np.empty_like(emissions)
    incoming = np.ones((num_labels, num_lanes))
    for _ in range(num_lanes):
        message = incoming
        for step in range(_LANE_STEPS):
            messages[step] = np.where(is_start[step], 1.0, message)
            belief = messages[step] * emissions[step]
            message = transitions.T @ (belief / belief.sum(axis=0))
        next_incoming = np.hstack([incoming[:, :1], message[:, :-1]])
        if np.allclose(next_incoming, incoming, rtol=1e-12, atol=0):
            break
        incoming = next_incoming
    return messages.transpose(2, 0, 1).reshape(-1, num_labels)[:num_positions]
