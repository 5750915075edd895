"""Tests for the backtracking encoder and the decoder, checked against the SentencePiece library."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor

from placewright.llm.corpus import tokenizer_file
from placewright.llm.piece_encoding import Decoder, Encoder, PieceModel, decode, encode
from placewright.llm.queries import PIECE_VOCABULARY
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file(PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(tokenizer_file(PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def encoded(model):
    encoder = Encoder(model)
    return lambda texts: encoder(pa.array(texts, pa.string()))[0].to_pylist()


@settings(database=None, deadline=None, max_examples=300)
@given(
    strategies.lists(strategies.text() | strategies.text("aet .=-\r\n▁"), min_size=1)
)
def test_encoding_matches_sentencepiece_for_arbitrary_text(encoded, library, texts):
    assert encoded(texts) == library.encode(texts)


def test_backtracking_and_tie_breaking_on_concatenated_pieces_and_repeated_characters(
    encoded, library, model
):
    rng, pieces = random.Random(0), list(model.ids)
    concatenated = ["".join(rng.choices(pieces, k=8)) for _ in range(3000)]
    char_runs = [
        f"x{character * length}y" for character in " =-.a*" for length in range(1, 70)
    ]
    assert encoded(pieces + concatenated + char_runs) == library.encode(
        pieces + concatenated + char_runs
    )


def test_decoding_matches_sentencepiece_for_random_ids(library, model):
    rng = random.Random(1)
    id_ranges = [range(3), range(3, 259), range(259, 300), range(32_000)]
    id_sequences = [
        [rng.choice(rng.choice(id_ranges)) for _ in range(rng.randrange(6))]
        for _ in range(5000)
    ]
    assert Decoder(model)(pa.array(id_sequences))[0].to_pylist() == [
        library.decode(ids) for ids in id_sequences
    ]


def test_invalid_ids_decode_to_null(spark, model):
    ids_df = spark.createDataFrame(
        [(ids,) for ids in (None, [300, None], [], [32_000], [-1])], "ids array<long>"
    )
    assert [row.decoded for row in decode(ids_df, model).collect()] == [
        None,
        None,
        "",
        None,
        None,
    ]


def test_edge_case_rows_round_trip(spark, library, model):
    rows = decode(
        encode(make_documents_df(spark, EDGE_CASE_ROWS), model), model
    ).collect()
    assert [row[:4] for row in rows] == EDGE_CASE_ROWS
    assert [row.ids for row in rows] == library.encode([row.text or "" for row in rows])
    assert all(row.decoded == library.decode(row.ids) for row in rows)
    assert_extra_columns_preserved(rows, "ids")


def test_handles_invalid_utf8_and_empty_input(spark, model):
    invalid_utf8_df = spark.sql("SELECT string(X'61FF') AS text")
    assert decode(encode(invalid_utf8_df, model), model).first().decoded == "a�"
    assert decode(encode(make_documents_df(spark, []), model), model).collect() == []
