"""Cross-polytope LSH (Andoni et al., "Practical and optimal LSH for angular distance", 2015)."""

import numpy as np

_ROTATION_ROUNDS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the fast orthonormal Walsh-Hadamard transform to each column. The row count must be a power of two."""
    for level in range(len(columns).bit_length() - 1):
        first, second = columns.reshape(1 << level, 2, -1).swapaxes(0, 1)
        columns = np.stack([first + second, first - second], axis=1).reshape(
            columns.shape
        )
    return columns / np.sqrt(len(columns))


class HashTable:
    """Assigns vectors to 2**`bits` buckets by their direction.

    Each vector is pseudo-randomly rotated (three rounds of sign flips and Hadamard transforms) and mapped to the
    nearest signed axis. A bucket id combines the nearest axes from several rotations, the last of which may use
    only a subset of its axes. `number` is the random seed, so tables with different values are independent.
    """

    def __init__(self, dimension: int, bits: int, number: int):
        self._size = 1 << (dimension - 1).bit_length()
        full_rotations, remaining_bits = divmod(bits, self._size.bit_length())
        self._axes = [self._size] * full_rotations + [1 << remaining_bits >> 1] * (
            remaining_bits > 0
        )
        shape = (len(self._axes), _ROTATION_ROUNDS, self._size, 1)
        self._signs = np.random.default_rng(number).choice([-1.0, 1.0], shape)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each vector."""
        bucket_ids = np.zeros(len(vectors), np.int64)
        for cosines in self._closeness(vectors):
            bucket_ids = bucket_ids * cosines.shape[1] + cosines.argmax(axis=1)
        return bucket_ids

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return each vector's top `num_probes` buckets by total cosine similarity, starting with its own bucket."""
        buckets = np.zeros((len(vectors), 1), np.int64)
        scores = np.zeros((len(vectors), 1))
        for cosines in self._closeness(vectors):
            order = np.argsort(-cosines, axis=1, kind="stable")
            # Prune combinations: the sum of the i-th and j-th best of two sorted lists ranks no better than i * j.
            min_ranks = np.outer(
                np.arange(buckets.shape[1]) + 1, np.arange(order.shape[1]) + 1
            )
            bucket_idx, axis_idx = np.nonzero(min_ranks <= num_probes)
            buckets = buckets[:, bucket_idx] * cosines.shape[1] + order[:, axis_idx]
            scores = scores[:, bucket_idx] + np.take_along_axis(
                cosines, order[:, axis_idx], axis=1
            )
            top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :num_probes]
            buckets = np.take_along_axis(buckets, top_idx, axis=1)
            scores = np.take_along_axis(scores, top_idx, axis=1)
        return buckets

    def _closeness(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the cosine similarity of each vector to each signed axis, as one array per rotation."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((self._size, len(vectors)))
        unit_vectors[: vectors.shape[1]] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        cosines = []
        for rotation_signs, num_axes in zip(self._signs, self._axes):
            rotated = unit_vectors
            for signs in rotation_signs:
                rotated = hadamard_transform(rotated * signs)
            cosines.append(np.hstack([rotated[:num_axes].T, -rotated[:num_axes].T]))
        return cosines
