"""Tests for sequence packing, checked against full-text tokenization and per-piece best-fit decreasing."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from placewright.llm.corpus import tokenizer_file
from placewright.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    plan_slots,
)
from placewright.llm.queries import BYTE_VOCABULARY
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df


def best_fit_decreasing(lengths, capacity):
    """Pack the lengths with best-fit decreasing and return each sequence's remaining capacity, sorted."""
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return sorted(remaining_capacities)


def check_remaining_capacity(placements, capacity):
    """Assert that (sequence, offset, length) placements are contiguous and fit; return sorted remaining capacities."""
    used_by_sequence = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == used_by_sequence[sequence_id] <= capacity - length
        used_by_sequence[sequence_id] += length
    return sorted(capacity - used for used in used_by_sequence.values())


@settings(database=None, deadline=None)
@given(strategies.dictionaries(strategies.integers(1, 32), strategies.integers(1, 25)))
def test_histogram_plan_matches_per_piece_best_fit_decreasing(histogram):
    slots = [
        (
            run.first_sequence + slot // run.per_sequence,
            run.offset + slot % run.per_sequence * run.length,
            run.length,
        )
        for run in plan_slots(histogram, 32)
        for slot in range(run.count)
    ]
    assert Counter(length for _, _, length in slots) == histogram
    assert check_remaining_capacity(slots, 32) == best_fit_decreasing(
        Counter(histogram).elements(), 32
    )


def test_plan_size_is_bounded_for_large_counts():
    rng = random.Random(0)
    assert (
        len(
            plan_slots(
                {length: rng.randrange(10**12) for length in range(1, 1025)}, 1024
            )
        )
        < 5000
    )


def test_piece_token_ids_match_full_text_tokenization(spark):
    rng = random.Random(0)
    fragments = [*" \n\n\t.!'sé×1a", " ", " ", "\u0085", "中", "'ll", "<|endoftext|>"]
    rows = EDGE_CASE_ROWS + [
        (doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(1000)
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_VOCABULARY))
    expected = Counter()
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, end in enumerate(range(len(token_ids), 0, -16)[::-1]):
            start = max(0, end - 16)
            expected[
                doc_id, piece_index, start, end - start, token_ids[start:end].tobytes()
            ] += 1
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows), tokenizer_file(BYTE_VOCABULARY), capacity=16
    )
    assert Counter(map(tuple, pieces_df.collect())) == expected


def test_assigns_slot_to_every_piece_despite_many_duplicates(spark, as_if_large):
    rng = random.Random(1)
    rows = [(None, 7)] * 200 + [(doc_id, rng.randint(1, 16)) for doc_id in range(400)]
    pieces_df = spark.createDataFrame(rows, "doc_id long, length long").selectExpr(
        "*", "-1 AS rank", "-1 AS offset"
    )
    packed_rows = pack_pieces(pieces_df, 16).collect()
    assert Counter(
        (row.doc_id, row.length, row.rank) for row in packed_rows
    ) == Counter((*row, -1) for row in rows)
    placements = [(row.sequence_id, row.offset, row.length) for row in packed_rows]
    assert check_remaining_capacity(placements, 16) == best_fit_decreasing(
        [length for _, length in rows], 16
    )


def test_sequences_are_assembled_in_order(spark):
    pieces_df = spark.createDataFrame(
        [(1, 1, b"aaaa"), (2, 2, b"bbbbcccc")], "doc_id long, length long, ids binary"
    )
    assert assemble_sequences(pack_pieces(pieces_df, 3)).collect() == [
        (0, b"bbbbccccaaaa", [2, 1], [2, 1])
    ]


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(
        tokenize_into_pieces(
            make_documents_df(spark, []), tokenizer_file(BYTE_VOCABULARY)
        )
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="from 1 to 16"):
        plan_slots({length: 1}, 16)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_pieces(
            make_documents_df(spark, []), tokenizer_file("word_bpe_49k.json")
        )
