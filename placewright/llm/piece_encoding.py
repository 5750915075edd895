"""SentencePiece encoding and decoding for BPE models, using backtracking instead of merging.

A sequence of pieces is the BPE encoding of its text if and only if re-encoding each adjacent pair yields the same
pair. The encoder therefore takes the longest match at each position, falls back to shorter ones until it finds one
compatible with the previous piece, and backtracks if there is none. A bitfield records failed positions so they are
never retried, which keeps the running time linear in the text length.
"""

import re
from array import array
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from placewright.llm.batches import (
    BatchFunction,
    lengths_to_offsets,
    to_bytes_and_offsets,
    sanitized_text,
    with_batch_columns,
)
from placewright.llm.segments import ENCODING_SLICE_BYTES, SegmentEncoder

_SPACE_MARKER = "▁"
_PAIR_CACHE_SIZE = 1 << 18
_INVALID_BYTE = re.compile("[\udc80-\udcff]")
# Detects models that normalize case or width, strip whitespace or omit the prefix space.
_PROBE_TEXT = "  Ａ ﬁne\tDay, é  "


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. Pieces contain literal spaces instead of the space marker."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a BPE model with byte fallback and identity normalization. Raise ValueError for any other model."""
        processor = SentencePieceProcessor(model_file=path)
        byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError(f"{path} has no byte fallback")
        ids, scores, surfaces = {}, {}, []
        for token_id in range(processor.get_piece_size()):
            if processor.is_byte(token_id):
                surfaces.append(bytes([byte_ids.index(token_id)]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                piece = processor.id_to_piece(token_id).replace(_SPACE_MARKER, " ")
                ids[piece], scores[piece] = token_id, processor.get_score(token_id)
                surfaces.append(piece.encode())
        model = cls(ids, scores, byte_ids, surfaces)
        probe = _PROBE_TEXT + "".join(list(ids)[:1000])
        (encoded,) = Encoder(model)(pa.array([probe]))
        if encoded.to_pylist() != processor.encode([probe]) or not ids.keys() >= set(
            "".join(ids)
        ):
            raise ValueError(
                f"{path} is not a plain BPE model with identity normalization"
            )
        return model


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add an `ids` column with the token ids of the full `text`, without BOS or EOS tokens.

    Null or empty text yields an empty list. Rows are encoded independently without a shuffle, so long texts,
    duplicate rows and empty input need no special handling. Other columns pass through, including nulls; an
    existing `ids` column is overwritten.
    """
    return with_batch_columns(
        docs,
        sanitized_text(),
        "ids array<int>",
        lambda: Encoder(model),
        ENCODING_SLICE_BYTES,
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `ids` into a `decoded` text column, overwriting any existing column of that name.

    BOS and EOS tokens produce no text, and each invalid UTF-8 byte is replaced with U+FFFD. The result is null if
    the list is null or contains a null or out-of-vocabulary id.
    """
    return with_batch_columns(
        df, F.col("ids").cast("array<int>"), "decoded string", lambda: Decoder(model)
    )


def encode_and_decode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Compute `decode(encode(docs))` using one Python worker per task instead of two."""

    def make_batch_fn() -> BatchFunction:
        encoder, decoder = Encoder(model), Decoder(model)

        def round_trip(texts: pa.Array) -> list[pa.Array]:
            (ids,) = encoder(texts)
            return [ids, *decoder(ids)]

        return round_trip

    return with_batch_columns(
        docs,
        sanitized_text(),
        "ids array<int>, decoded string",
        make_batch_fn,
        ENCODING_SLICE_BYTES,
    )


class Encoder:
    """Encodes a batch of texts into lists of token ids."""

    def __init__(self, model: PieceModel):
        self._scores = model.scores
        self._byte_ids = model.byte_ids
        self._packed_ids = {
            piece: array("i", [token_id]).tobytes()
            for piece, token_id in model.ids.items()
        }
        self._next_shorter = {
            piece: self._longest_prefix(piece[:-1]) for piece in model.ids
        }
        # The automaton scans reversed text, so matches ending at a character are the pieces that start there.
        self._automaton = ahocorasick.Automaton()
        for piece in model.ids:
            self._automaton.add_word(piece[::-1], piece)
        self._automaton.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._merge_back_into_themselves)
        self._separable = self._separable_bytes()
        self._segments = SegmentEncoder(self._may_cut, self._encode_each)

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        normalized = [
            text and " " + text.replace(_SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        ids, offsets = self._segments(pa.array(normalized, pa.large_string()))
        return [pa.ListArray.from_arrays(offsets, ids)]

    def split(self, text: str) -> list[str]:
        """Split `text` into its BPE pieces. Each out-of-vocabulary character becomes a separate piece."""
        size = len(text)
        is_compatible = self._compatible
        next_shorter = self._next_shorter
        # Matches are returned longest first, keyed by their start position counted from the end of the text.
        longest_matches = dict(reversed(list(self._automaton.iter(text[::-1]))))
        failed = bytearray(size // 8 + 1)
        pieces = [""]
        position = 0
        piece = longest_matches.get(size - 1) or text[0]
        while True:
            end = position + len(piece)
            if not failed[end >> 3] >> (end & 7) & 1 and is_compatible(
                pieces[-1], piece
            ):
                pieces.append(piece)
                if end == size:
                    return pieces[1:]
                position = end
                piece = longest_matches.get(size - 1 - end) or text[end]
            elif not (piece := next_shorter.get(piece)):
                failed[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)

    def _merge_back_into_themselves(self, left: str, right: str) -> bool:
        """Return whether BPE on `left + right` (highest score first, leftmost on ties) yields the same two pieces."""
        get_score = self._scores.get
        symbols = list(left + right)
        merge_scores = [
            get_score(first + second, -inf) for first, second in pairwise(symbols)
        ]
        while merge_scores and (best_score := max(merge_scores)) > -inf:
            i = merge_scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del merge_scores[i]
            if i:
                merge_scores[i - 1] = get_score(symbols[i - 1] + symbols[i], -inf)
            if i < len(merge_scores):
                merge_scores[i] = get_score(symbols[i] + symbols[i + 1], -inf)
        return symbols == ([left, right] if left else [right])

    def _encode_each(self, segments: list[str]) -> pa.Array:
        lookup = self._packed_ids.get
        fallback = self._byte_fallback
        ids = [
            b"".join(
                [lookup(piece) or fallback(piece) for piece in self.split(segment)]
            )
            for segment in segments
        ]
        return pa.array(ids, pa.large_binary())

    def _byte_fallback(self, character: str) -> bytes:
        return array(
            "i", [self._byte_ids[value] for value in character.encode()]
        ).tobytes()

    def _longest_prefix(self, text: str) -> str:
        while text and text not in self._scores:
            text = text[:-1]
        return text

    def _separable_bytes(self) -> np.ndarray:
        """Build a lookup table of byte pairs that span a character boundary and are never adjacent within a piece."""
        # Use 0xFF as the delimiter because it never occurs in UTF-8.
        data = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self._scores), np.uint8
        )
        separable = np.ones((256, 256), bool)
        separable[data[:-1], data[1:]] = False
        separable[:, 0x80:0xC0] = False
        return separable.ravel()

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        return self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]]


class Decoder:
    """Decodes a batch of token id lists into texts."""

    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._opens_word = {
            token_id for piece, token_id in model.ids.items() if piece.startswith(" ")
        }

    def __call__(self, id_lists: pa.Array) -> list[pa.Array]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        list_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        clipped_ids = ids.clip(0, len(self._surfaces) - 1)
        is_invalid = id_lists.is_null().to_numpy(zero_copy_only=False)
        is_invalid[
            np.searchsorted(list_offsets, np.flatnonzero(clipped_ids != ids), "right")
            - 1
        ] = True
        data, piece_offsets = to_bytes_and_offsets(self._surfaces.take(clipped_ids))
        # Bytes must not combine across a BOS or EOS token, so decode the chunks between them separately.
        text_offsets = piece_offsets[list_offsets]
        splits = np.union1d(
            text_offsets, piece_offsets[1:][np.diff(piece_offsets) == 0]
        )
        chunks = [
            _decode_utf8(data[start:end].tobytes())
            for start, end in pairwise(splits.tolist())
        ]
        texts = [
            "".join(chunks[start:end])
            for start, end in pairwise(np.searchsorted(splits, text_offsets).tolist())
        ]
        # Strip the prefix space added during encoding.
        first_nonempty = np.searchsorted(piece_offsets, text_offsets, "right") - 1
        texts = [
            text[1:] if text and clipped_ids[i] in self._opens_word else text
            for text, i in zip(texts, first_nonempty)
        ]
        return [pa.array(texts, pa.string(), mask=is_invalid)]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub("�", data.decode(errors="surrogateescape"))
