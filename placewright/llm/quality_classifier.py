"""Text quality classifier using ordinal regression on hashed token, word shape and repetition features."""

import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewright.llm.batches import mix64
from placewright.llm.fitting import SampleLimits, draw_sample
from placewright.llm.ordinal import Features, OrdinalModel, fit_ordinal, predict
from placewright.llm.words import TokenizedTexts

_REPEAT_SIZES = (1, 2, 4, 8)
_LENGTH_SEED = 1 << 32


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    grade: str,
    bound: SampleLimits = SampleLimits(),
    sparsity: float = 0.05,
) -> OrdinalModel:
    """Fit a quality model on a bounded sample of the documents labelled in `ratings` (doc_id, `grade`).

    Grades can be any numbers; higher is better. Ratings with a null id or grade, or with no matching text, are
    ignored. If there are no ratings, the model always predicts grade 1.
    """
    return fit_ordinal(
        draw_sample(docs, ratings, grade, bound),
        token_shares,
        sparsity,
        default_grade=1,
    )


def grade_quality(
    docs: DataFrame,
    model: OrdinalModel,
    least_grade: float = 1,
    confidence: float = 0.5,
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (P(grade >= `least_grade`)) and `kept` columns.

    `kept` is true if `tail_probability` >= `confidence`. Texts are not truncated, and null text is treated as
    empty. Rows are scored independently without a shuffle: duplicates get identical results, and empty input returns
    an empty result. Other columns pass through, including nulls; existing columns with these names are overwritten.
    """
    graded = predict(docs, model, "expected_grade", "tail_probability", least_grade)
    return graded.withColumn("kept", F.col("tail_probability") >= confidence)


def token_shares(texts: pa.Array) -> Features:
    """Return the square root of the fraction of each text's tokens that have each feature.

    A token's features are its lowercase form, the word shape of its suffix, the log2 length bucket of its text,
    and whether the n-gram ending at it (n = 1, 2, 4 or 8) occurred earlier in the text.
    """
    tokens = TokenizedTexts(texts, _lower_case)
    shapes = TokenizedTexts(texts, _character_class)
    text_idx = tokens.text
    counts = np.diff(tokens.bounds)
    token_hashes = tokens.hash[tokens.form]
    length_hashes = mix64(np.log2(counts + 1).astype(np.uint64) + _LENGTH_SEED)
    occurrences = [
        (text_idx, token_hashes),
        (text_idx, shapes.suffix(3)[shapes.form]),
        (text_idx, length_hashes[text_idx]),
    ]
    ngram_hashes = mix64(token_hashes + text_idx.view(np.uint64))
    positions = np.arange(len(text_idx)) - tokens.bounds[text_idx]
    for n in _REPEAT_SIZES:
        is_full_ngram = positions >= n - 1
        duplicate_text_idx = text_idx[is_full_ngram][
            pd.Index(ngram_hashes[is_full_ngram]).duplicated()
        ]
        occurrences.append((duplicate_text_idx, mix64(np.array([n], np.uint64))))
        ngram_hashes = mix64(np.roll(ngram_hashes, n)) + ngram_hashes
    features = Features.counted(len(texts), occurrences)
    return features._replace(
        values=np.sqrt(
            features.values / np.repeat(counts, features.sizes), dtype=np.float32
        )
    )


def _lower_case(character: str) -> str:
    return " " if character.isspace() else character.lower()[0]


def _character_class(character: str) -> str:
    """Map uppercase letters to "A", other letters to "a" and digits to "0". Punctuation is left unchanged."""
    if character.isspace():
        return " "
    if character.isupper():
        return "A"
    return {"L": "a", "M": "a", "N": "0"}.get(
        unicodedata.category(character)[0], character
    )
