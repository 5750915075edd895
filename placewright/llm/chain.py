"""Forward-backward inference for linear-chain models over concatenated sequences."""

from math import isqrt

import numpy as np

_TOLERANCE = 1e-12


class ChainPosterior:
    """Posterior distribution over label sequences, given emission and transition scores.

    `emissions` has one row per label and one column per position. `opens` marks each sequence's first position.
    """

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, opens: np.ndarray
    ):
        self._peaks = emissions.max(axis=0)
        self._opens = opens
        self._evidence = np.exp(emissions - self._peaks)
        self._moves = np.exp(transitions)
        self._forward = (
            _forward_messages(self._evidence, self._moves.T, opens) * self._evidence
        )
        self._backward = _forward_messages(
            self._evidence[:, ::-1], self._moves, np.roll(opens, -1)[::-1]
        )[:, ::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        joint = self._forward * self._backward
        return joint / joint.sum(axis=0)

    def log_partition(self) -> float:
        """Return the log partition function, summed over all sequences."""
        return np.log(self._forward.sum(axis=0)).sum() + self._peaks.sum()

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        forward = self._forward[:, :-1]
        backward = (self._evidence * self._backward)[:, 1:]
        normalizers = (self._moves.T @ forward * backward).sum(axis=0)
        return self._moves * (forward @ (backward * ~self._opens[1:] / normalizers).T)


def _forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, opens: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position from the preceding positions in its sequence.

    Positions are split into chunks and the recursion is vectorized across them, so one long sequence is as fast as
    many short ones. Each chunk starts from a uniform message and is then recomputed from the end of the previous
    chunk until the messages converge. This takes few steps because the effect of the initial message decays quickly.
    """
    num_labels, num_positions = emissions.shape
    chunk_size = isqrt(num_positions) // 2 + 1
    padding = -num_positions % chunk_size
    emissions = np.pad(emissions, ((0, 0), (0, padding)), constant_values=1).reshape(
        num_labels, -1, chunk_size
    )
    emissions = np.ascontiguousarray(emissions.transpose(2, 0, 1))
    opens = np.pad(opens, (0, padding)).reshape(-1, chunk_size).T.copy()
    return (
        _sweep_until_converged(emissions, transitions, opens)
        .transpose(1, 2, 0)
        .reshape(num_labels, -1)[:, :num_positions]
    )


def _sweep_until_converged(
    emissions: np.ndarray, transitions: np.ndarray, opens: np.ndarray
) -> np.ndarray:
    """Return messages indexed by (step, label, chunk). At least one more chunk converges with each sweep."""
    chunk_size, num_chunks = opens.shape
    messages = np.zeros_like(emissions)
    message = np.ones_like(emissions[0])
    for sweep in range(num_chunks):
        for step in range(chunk_size):
            message[:, opens[step]] = 1
            if (
                sweep
                and (np.abs(message - messages[step]) <= _TOLERANCE * message).all()
            ):
                return messages
            messages[step] = message
            belief = message * emissions[step]
            message = transitions @ (belief / belief.sum(axis=0))
        message = np.roll(message, 1, axis=1)
    return messages
