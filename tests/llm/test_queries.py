"""Tests for the operators on the sample tables, checked against SQL, tokenizer libraries and held-out labels."""

import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from placewright.llm import queries
from placewright.llm.corpus import read_table, tokenizer_file
from placewright.llm.quality_classifier import fit_quality, grade_quality
from placewright.llm.toxicity import fit_severity, grade_severity
from tests.support import assert_matches_sql, collect_by_key, query


@pytest.fixture(scope="module")
def texts(sample_data):
    return dict(query(sample_data, "SELECT doc_id, text FROM documents").fetchall())


@pytest.mark.parametrize(
    "job", [queries.documents_without_boilerplate, queries.near_duplicate_documents]
)
def test_matches_reference_sql(spark, sample_data, job):
    assert assert_matches_sql(spark, job, sample_data) > 0


def test_packing_wastes_under_one_percent_and_checksums_match_token_ids(
    spark, sample_data, texts
):
    pieces = queries.packed_pieces(spark, sample_data).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.BYTE_VOCABULARY))
    token_ids_by_doc = {
        doc_id: np.array([*tokenizer.encode(text).ids, 2], "<u4")
        for doc_id, text in texts.items()
    }
    assert all(
        zlib.crc32(token_ids_by_doc[row.doc_id][row.start :][: row.length])
        == row.ids_crc32
        for row in pieces
    )
    assert sum(row.length for row in pieces) == sum(map(len, token_ids_by_doc.values()))
    assert sum(row.length for row in pieces) > 0.99 * 1024 * len(
        {row.sequence_id for row in pieces}
    )


def test_digests_match_sentencepiece(spark, sample_data, texts):
    processor = SentencePieceProcessor(
        model_file=tokenizer_file(queries.PIECE_VOCABULARY)
    )

    def summarize_tokens(ids):
        return len(ids), *(
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), processor.decode(ids))
        )

    actual = collect_by_key(
        queries.piece_round_trip(spark, sample_data),
        ["n_tokens", "ids_sha256", "decoded_sha256"],
        "doc_id",
    )
    assert actual == {
        doc_id: summarize_tokens(processor.encode(text))
        for doc_id, text in texts.items()
    }


def test_predicts_language_of_held_out_documents(spark, sample_data):
    predictions_df = queries.document_languages(spark, sample_data).filter("held_out")
    rows = predictions_df.join(
        read_table(spark, sample_data, "documents"), "doc_id"
    ).collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98


@pytest.mark.parametrize(
    ("fit", "grade", "label", "good", "accuracy"),
    [
        (fit_severity, grade_severity, "toxic", 0, 0.98),
        (fit_quality, grade_quality, "quality", 1, 0.99),
    ],
)
def test_classifiers_agree_with_held_out_labels(
    spark, sample_data, fit, grade, label, good, accuracy
):
    docs_df, labels_df = (
        read_table(spark, f"{sample_data}/../sf0.1", name)
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    graded_df = grade(
        docs_df.filter(is_held_out), fit(docs_df, labels_df.filter(~is_held_out), label)
    ).join(labels_df, "doc_id")
    assert (
        np.mean(
            [
                row.kept == (row[label] == good)
                for row in graded_df.select("kept", label).collect()
            ]
        )
        > accuracy
    )


def test_outliers_match_low_quality_labels(spark, sample_data):
    evaluated_df = queries.quality_verdicts(spark, sample_data).filter(
        "NOT base_failed"
    )
    rows = evaluated_df.join(
        read_table(spark, sample_data, "labels"), "doc_id"
    ).collect()
    assert all(row.kept for row in rows if row.quality)
    # Many groups in this small sample have too few documents for outlier detection.
    assert np.mean([not row.kept for row in rows if not row.quality]) > 0.6
