"""Word tokenization for a batch of texts, with substring hashes for use as model features."""

import unicodedata
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa

from placewright.llm.batches import lengths_to_offsets, mix64

_HASH_BASE = 0x9E3779B97F4A7C15


def lower_letter(character: str) -> str:
    """Lowercase a letter or combining mark, and map any other character to a space."""
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


class TokenizedTexts:
    """A batch of texts split into words at the characters that `normalize_char` maps to a space.

    Features depend only on spelling, so they are computed per distinct word, or *form*.

    Per word:  `form` (its form index) and `position` (its character offset in the batch).
    Per form:  `start` and `end` of one occurrence, which has a space on either side, and `hash`.
    Per text:  `bounds` (its word offsets in the batch) and `origin` (its character offset in the batch).
    """

    def __init__(self, texts: pa.Array, normalize_char: Callable[[str], str]):
        strings = texts.to_pylist()
        code_points = np.frombuffer(
            " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )
        char_map = np.bincount(code_points).astype(np.uint32)
        unique_code_points = np.flatnonzero(char_map)
        char_map[unique_code_points] = [
            ord(normalize_char(chr(code_point))) for code_point in unique_code_points
        ]
        code_points = char_map[code_points]

        # Polynomial rolling hash modulo 2**64: any substring's hash is computed from two prefix sums and one power.
        self._powers = np.cumprod(
            np.broadcast_to(np.uint64(_HASH_BASE), len(code_points) + 1)
        )
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(code_points * self._powers[:-1], out=self._sums[1:])
        self._rescale = np.uint64(pow(_HASH_BASE, -len(code_points), 1 << 64))

        boundaries = np.flatnonzero(np.diff(code_points != ord(" "))) + 1
        self.position = boundaries[0::2]
        ends = boundaries[1::2]
        self.origin = lengths_to_offsets([len(string) + 1 for string in strings]) + 1
        self.bounds = np.searchsorted(self.position, self.origin)
        self.form, hashes = pd.factorize(self._polynomial(self.position, ends))
        form_to_word = np.empty(len(hashes), np.int64)
        form_to_word[self.form] = np.arange(len(self.form))
        self.start = self.position[form_to_word]
        self.end = ends[form_to_word]
        self.hash = mix64(hashes)

    @property
    def text(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def stretch(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash the substrings from `start` to `end`. A substring hashes differently from an identical whole word."""
        return mix64(~self._polynomial(start, end))

    def prefix(self, length: int) -> np.ndarray:
        """Hash the first `length` characters of each form."""
        return self.stretch(
            self.start - 1, np.minimum(self.start + length, self.end + 1)
        )

    def suffix(self, length: int) -> np.ndarray:
        """Hash the last `length` characters of each form."""
        return self.stretch(np.maximum(self.end - length, self.start - 1), self.end + 1)

    def _polynomial(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (
            (self._sums[end] - self._sums[start])
            * self._powers[::-1][start]
            * self._rescale
        )
