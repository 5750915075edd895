"""Tokenize full texts efficiently by encoding only their distinct segments."""

from collections.abc import Callable
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placewright.llm.batches import from_bytes_and_offsets, to_bytes_and_offsets

ID_TYPE = np.dtype("<i4")
# Use larger slices than usual, since the fraction of distinct segments decreases as a slice grows.
ENCODING_SLICE_BYTES = 4 << 20
_MAX_CACHE_BYTES = 32 << 20
_SEGMENTS_PER_CALL = 512
_EMPTY_BINARY_ARRAY = pa.array([], pa.large_binary())


class SegmentEncoder:
    """Splits texts at boundaries that no token can span, and encodes each distinct segment once.

    `boundary_fn` maps UTF-8 bytes to a mask of whether a split is allowed between each adjacent pair. `encode_fn` maps
    segments to their token ids, as bytes of `ID_TYPE`. Encoded segments are cached across calls, up to a memory limit.
    """

    def __init__(
        self,
        boundary_fn: Callable[[np.ndarray], np.ndarray],
        encode_fn: Callable[[list[str]], pa.Array],
    ):
        self._may_cut = boundary_fn
        self._encode = encode_fn
        self._known = self._known_ids = _EMPTY_BINARY_ARRAY

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        data, text_offsets = to_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = from_bytes_and_offsets(data, boundaries).dictionary_encode()
        ids, segment_offsets = to_bytes_and_offsets(
            self._encoded(segments.dictionary).take(segments.indices)
        )
        return (
            ids.view(ID_TYPE),
            segment_offsets[np.searchsorted(boundaries, text_offsets)]
            // ID_TYPE.itemsize,
        )

    def _encoded(self, segments: pa.Array) -> pa.Array:
        if self._known.nbytes + self._known_ids.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since frequent segments tend to be cached early.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        cache_indices = pc.index_in(segments, self._known)
        uncached = segments.filter(cache_indices.is_null())
        new_indices = np.arange(len(uncached), dtype=np.int32) + len(self._known)
        strings = uncached.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        encoded = [
            self._encode(list(batch)) for batch in batched(strings, _SEGMENTS_PER_CALL)
        ]
        self._known = pa.concat_arrays([self._known, uncached])
        self._known_ids = pa.concat_arrays([self._known_ids, *encoded])
        return self._known_ids.take(
            pc.replace_with_mask(cache_indices, cache_indices.is_null(), new_indices)
        )
