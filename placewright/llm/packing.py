"""Best-fit packing of documents into training sequences, planned from a length histogram.

`tokenize_into_pieces` tokenizes documents and splits oversized ones, `pack_pieces` assigns each piece a sequence and
offset, and `assemble_sequences` concatenates the pieces of each sequence. Best-fit packing is sequential, but pieces
of equal length are interchangeable. It can therefore run on the length histogram, whose size is independent of the
corpus (Krell et al., "Efficient sequence packing without cross-contamination", 2021).
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from placewright.llm.batches import (
    BatchFunction,
    lengths_to_offsets,
    from_bytes_and_offsets,
    run_indices_and_positions,
    sanitized_text,
    with_batch_columns,
)
from placewright.llm.segments import ENCODING_SLICE_BYTES, ID_TYPE, SegmentEncoder
from placewright.scratch import write_scratch_table
from placewright.session import get_shuffle_partitions

CAPACITY = 1024
END_ID = 2
_IS_PUNCTUATION = np.isin(np.arange(256), list(b',.;:!?")#$%&*'))


class SlotAllocation(NamedTuple):
    """Slots for `count` pieces of equal length in consecutive sequences, `per_sequence` each, starting at `offset`."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int
    per_sequence: int


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, eos_id: int = END_ID
) -> DataFrame:
    """Tokenize documents into pieces: `doc_id`, `piece` (0-based), `start`, `length` and `ids` (32-bit little-endian).

    Each `text` is encoded with a byte-level BPE tokenizer and terminated with `eos_id`. A document that fits in
    `capacity` is one piece. Longer documents are split without truncation so that all pieces but the first are full.
    Null or empty text yields only the EOS token. Every row is treated as a document, including duplicates and rows
    with a null id. Other columns are ignored, and empty input returns an empty result.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_plain_byte_level(Tokenizer.from_str(tokenizer_json))

    def make_batch_fn() -> BatchFunction:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        encode = SegmentEncoder(
            _is_word_boundary, lambda segments: _encode_each(tokenizer, segments)
        )
        return lambda texts: [_split_into_pieces(*encode(texts), capacity, eos_id)]

    schema = "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
    tokenized = with_batch_columns(
        docs.select("doc_id", "text"),
        sanitized_text(),
        schema,
        make_batch_fn,
        ENCODING_SLICE_BYTES,
    )
    return tokenized.select("doc_id", F.inline("pieces"))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Bin-pack rows by `length` into sequences without gaps, adding `sequence_id` and `offset`.

    Pieces are assigned to the planned slots by their rank among pieces of equal length. Ties, including duplicate
    rows, are broken by input position. Other columns pass through one shuffle; existing `sequence_id` and `offset`
    columns are overwritten. Empty input returns an empty result. Raises ValueError if a length is null or outside
    the range 1 to `capacity`.
    """
    spark = pieces.sparkSession
    df = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), F.col("length").cast("long")
    )
    materialized_df, _ = write_scratch_table(
        df.withColumn("place", F.monotonically_increasing_id())
    )
    histogram = dict(materialized_df.groupBy("length").count().take(capacity + 1))
    columns = (
        np.array(plan_slots(histogram, capacity), np.int64)
        .reshape(-1, len(SlotAllocation._fields))
        .T
    )
    plan = spark.createDataFrame(pa.table(list(columns), SlotAllocation._fields))
    joined_df = _with_rank_in_length(materialized_df).join(F.broadcast(plan), "length")
    return joined_df.filter(
        "rank >= first_rank AND rank < first_rank + count"
    ).selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and its pieces' `doc_ids` and `lengths` in order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Compute a best-fit decreasing packing plan from a histogram of piece lengths.

    Identically filled sequences are grouped into a run. Each length adds at most two runs, and a run is revisited
    only with less than half its free space or after a split, so the plan has O(capacity * log capacity) entries.
    """
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    plan: list[SlotAllocation] = []
    # Sorted runs of (free space, first sequence, sequence count). Start with enough empty sequences for the worst case.
    runs = [(capacity, 0, sum(histogram.values()))]
    for length, total in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < total:
            free_space, first_id, available = runs.pop(bisect_left(runs, (length,)))
            per_sequence = min(free_space // length, total - rank)
            used = min(available, (total - rank) // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    rank,
                    used * per_sequence,
                    first_id,
                    capacity - free_space,
                    per_sequence,
                )
            )
            insort(runs, (free_space - per_sequence * length, first_id, used))
            if used < available:
                insort(runs, (free_space, first_id + used, available - used))
            rank += used * per_sequence
    return plan


def _with_rank_in_length(df: DataFrame) -> DataFrame:
    """Add a 0-based `rank` within each length. Lengths are heavily skewed toward full pieces, so rank in shards."""
    sharded = df.withColumn(
        "shard",
        F.pmod(F.xxhash64("place"), F.lit(get_shuffle_partitions(df.sparkSession))),
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .withColumn("before", running_total - F.col("count"))
    )
    numbered = sharded.withColumn(
        "number",
        F.row_number().over(Window.partitionBy("length", "shard").orderBy("place")),
    )
    return numbered.join(shard_offsets, ["length", "shard"]).selectExpr(
        "row", "length", "before + number - 1 AS rank"
    )


def _require_plain_byte_level(tokenizer: Tokenizer) -> None:
    """Raise ValueError if splitting text at `_is_word_boundary` could change the tokenizer's output."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    splits_words = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    alters_text = tokenizer.normalizer or tokenizer.truncation or tokenizer.padding
    spans_boundary = any(
        token.rstrip
        or token.single_word
        or _is_word_boundary(np.frombuffer(token.content.encode(), np.uint8)).any()
        for token in added_tokens
    )
    if not splits_words or alters_text or spans_boundary:
        raise ValueError(
            "packing needs a byte-level BPE tokenizer without normalizer, padding or multi-word tokens"
        )


def _is_word_boundary(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte boundaries where the byte-level regex splits regardless of context.

    These are between non-whitespace and a space or newline, between a letter and common punctuation, and after a
    single newline.
    """
    non_space = (data > 0x20) & (data < 0x7F)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # UTF-8 lead bytes 0xC3 to 0xDF never start whitespace. 0xC3 starts a letter, except for × and ÷.
    non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    is_newline = data[1:] == ord("\n")
    is_boundary = (
        non_space[:-1] & (is_newline | (data[1:] == ord(" ")))
        | is_letter[:-1] & _IS_PUNCTUATION[data[1:]]
    )
    is_boundary[1:] |= (
        is_boundary[:-1] & is_newline[:-1] & (is_letter[2:] | (data[2:] == 0xC3))
    )
    return is_boundary


def _encode_each(tokenizer: Tokenizer, segments: list[str]) -> pa.Array:
    tokens = tokenizer.encode(segments, is_pretokenized=True, add_special_tokens=False)
    offsets = (
        np.searchsorted(tokens.word_ids, np.arange(len(segments) + 1))
        * ID_TYPE.itemsize
    )
    return from_bytes_and_offsets(np.array(tokens.ids, ID_TYPE), offsets)


def _split_into_pieces(
    ids: np.ndarray, text_offsets: np.ndarray, capacity: int, eos_id: int
) -> pa.Array:
    """Append `eos_id` to each text and split it into a list of pieces of at most `capacity` tokens."""
    ids = np.insert(ids, text_offsets[1:], eos_id)
    doc_lengths = np.diff(text_offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_idx, piece_idx = run_indices_and_positions(piece_counts)
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    length = np.minimum(end, capacity)
    columns = [
        piece_idx,
        end - length,
        length,
        from_bytes_and_offsets(ids, lengths_to_offsets(length) * ID_TYPE.itemsize),
    ]
    pieces = pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids"])
    return pa.ListArray.from_arrays(lengths_to_offsets(piece_counts), pieces)
