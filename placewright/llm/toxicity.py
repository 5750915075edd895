"""Toxicity severity scoring, using ordinal regression on word and stem features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewright.llm.batches import mix64
from placewright.llm.fitting import SampleLimits, draw_sample
from placewright.llm.ordinal import Features, OrdinalModel, fit_ordinal, predict
from placewright.llm.words import TokenizedTexts, lower_letter

_STEM_SIZES = (4, 5, 6, 7)
_STEM_WINDOW_WORDS = 100
# Regularize so that a benign word that happens to occur in a few toxic texts cannot determine a prediction alone.
_RIDGE = 1.0


def fit_severity(
    docs: DataFrame,
    ratings: DataFrame,
    grade: str,
    bound: SampleLimits = SampleLimits(),
    sparsity: float = 0.05,
) -> OrdinalModel:
    """Fit a severity model on a bounded sample of the documents labelled in `ratings` (doc_id, `grade`).

    Grades can be any numbers, with 0 meaning non-toxic. Ratings with a null id or grade, or without a text, are
    ignored. If there are no ratings, the model scores every text as non-toxic.
    """
    sample = draw_sample(docs, ratings, grade, bound)
    return fit_ordinal(
        sample,
        words_and_stems,
        sparsity,
        default_grade=0,
        only_raising=True,
        ridge=_RIDGE,
    )


def grade_severity(
    docs: DataFrame, model: OrdinalModel, toxic_from: float = 1, tolerance: float = 0.5
) -> DataFrame:
    """Add `expected_severity`, `toxic_probability` (of a grade of at least `toxic_from`) and `kept`.

    A document is kept if that probability is at or below `tolerance`. Texts are not truncated, and a null text is
    scored as empty. Rows are scored independently, without a shuffle: duplicate rows get identical results, and empty
    input returns an empty result. Other columns, null or not, pass through unless they share an output column's name.
    """
    predictions = predict(
        docs, model, "expected_severity", "toxic_probability", toxic_from
    )
    return predictions.withColumn("kept", F.col("toxic_probability") <= tolerance)


def drop_toxic(
    docs: DataFrame, model: OrdinalModel, toxic_from: float = 1, tolerance: float = 0.5
) -> DataFrame:
    """Return the rows that `grade_severity` keeps, with all their columns unchanged."""
    predictions = grade_severity(
        docs.select(F.struct("*").alias("row"), "text"), model, toxic_from, tolerance
    )
    return predictions.filter("kept").select("row.*")


def words_and_stems(texts: pa.Array) -> Features:
    """Extract binary features for words, stems (word prefixes), and stems that recur within a window.

    Features are not normalized by text length, so padding a text does not dilute its toxicity.
    """
    words = TokenizedTexts(texts, lower_letter)
    text_ids, form_ids = np.divmod(
        np.unique(words.text * len(words.hash) + words.form, return_counts=True)[0],
        len(words.hash),
    )
    lengths = (words.end - words.start)[form_ids]
    stems = [
        (text_ids[lengths >= size], words.prefix(size)[form_ids[lengths >= size]])
        for size in _STEM_SIZES
    ]
    recurring = [_recurring_stems(words, size) for size in _STEM_SIZES]
    features = Features.counted(
        len(texts), [(text_ids, words.hash[form_ids]), *stems, *recurring]
    )
    return features._replace(values=np.ones(len(features.slots), np.float32))


def _recurring_stems(
    words: TokenizedTexts, stem_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text indices and hashes of stems shared by two different nearby words in the same text.

    A benign word may share a prefix with an insult, but two such words rarely occur in the same passage.
    """
    positions = np.flatnonzero((words.end - words.start >= stem_size)[words.form])
    stems = words.prefix(stem_size)[words.form[positions]]
    order = np.argsort(stems, kind="stable")
    positions, stems = positions[order], stems[order]
    text_ids = words.text[positions]
    in_window = (np.diff(text_ids) == 0) & (np.diff(positions) <= _STEM_WINDOW_WORDS)
    is_recurring = (
        in_window & (stems[1:] == stems[:-1]) & (np.diff(words.form[positions]) != 0)
    )
    return text_ids[1:][is_recurring], mix64(stems[1:][is_recurring])
