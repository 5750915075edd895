"""Filter out documents that are too short, repetitive, or outliers for their language and source.

Implemented entirely in Spark SQL. The texts are scanned once to compute statistics, and only those are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewright.functions.reuse import evaluate_once
from placewright.llm.batches import temp_column_name
from placewright.llm.corpus import WORD, make_document_key, join_verdicts
from placewright.llm.robust import chi_square_quantile, with_robust_distance
from placewright.scratch import write_scratch_table

PEER_COLUMNS = ("lang", "source")
FALSE_POSITIVE_RATE = 1e-6
_REPEAT_WINDOW_WORDS = 8
_SEGMENT_WORDS = 50
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
# Maps each statistic, transformed to be approximately normal, to its smallest meaningful difference.
_STATISTICS = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_punctuation / word_chars)": 0.04,
    "ln(n_fresh_words / n_words)": 0.1,
    "sqrt(n_dup_lines / n_lines)": 0.2,
    "sqrt(n_repeat_words / n_words)": 0.2,
}


def evaluate_quality(
    docs: DataFrame,
    peer_cols: Sequence[str] = PEER_COLUMNS,
    false_positive_rate: float = FALSE_POSITIVE_RATE,
) -> DataFrame:
    """Return each document's `doc_id`, counts (see `text_counts`), `base_failed`, `kept` and `distance`.

    A text fails the base rules if it has fewer than 20 words, or over 30% of its words are in repeated windows.
    The remaining documents are compared within their peer group, defined by `peer_cols`. `distance` is the squared
    robust Mahalanobis distance of their statistics. A document is kept if its distance is at or below the threshold
    that normally distributed data exceeds with probability `false_positive_rate`. The smaller the peer group, the
    less likely a document is to be flagged as an outlier.

    Null and empty texts have no words and fail. Long texts are not truncated. Null is treated as a regular value in
    `peer_cols`. Duplicates count once in a peer group, but every row gets a result, including duplicates and rows
    without an id. Other columns are ignored, and empty input returns an empty result.
    """
    return _compute_verdicts(docs, peer_cols, false_positive_rate).select(
        "document.doc_id", *_COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def drop_low_quality(
    docs: DataFrame,
    peer_cols: Sequence[str] = PEER_COLUMNS,
    false_positive_rate: float = FALSE_POSITIVE_RATE,
) -> DataFrame:
    """Return the rows that `evaluate_quality` keeps, with all their columns."""
    key_col = temp_column_name()
    rejected = (
        _compute_verdicts(docs, peer_cols, false_positive_rate)
        .filter("NOT kept")
        .select(F.col("document").alias(key_col))
    )
    return join_verdicts(
        docs,
        write_scratch_table(rejected.distinct())[0],
        _verdict_key(peer_cols) == F.col(key_col),
        "left_anti",
    )


def text_counts(text: Column) -> Column:
    """Return a struct of word, character and line counts for the full text.

    n_words, word_chars         words (delimited by ASCII whitespace), and their total length in code points
    n_fresh_words               distinct words summed over 50-word segments, to measure lexical diversity at any length
    n_symbols                   characters among # * $ % & | < >
    n_capitals, n_punctuation   uppercase letters, and ASCII punctuation
    n_lines, n_dup_lines        non-blank lines, and how many of them duplicate an earlier line
    n_repeat_words              words covered by an 8-word window that occurs more than once in the text
    """
    text = F.coalesce(text, F.lit(""))

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "n_fresh_words": _count_novel_words(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_punctuation": F.regexp_count(text, F.lit(r"\p{Punct}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                _has_duplicate_window_hash(words), _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in fields.items()]
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    return evaluate_once(
        all_words,
        lambda words: evaluate_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _count_novel_words(words: Column) -> Column:
    def add_segment_count(acc: Column, offset: Column) -> Column:
        return acc + F.size(
            F.array_distinct(F.slice(words, offset + 1, _SEGMENT_WORDS))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.size(words), F.lit(_SEGMENT_WORDS)),
        F.lit(0),
        add_segment_count,
    )


def _has_duplicate_window_hash(words: Column) -> Column:
    """Check whether any two windows share a hash. This pre-check avoids building the windows for most texts."""

    def double_window_width(hashes: Column, width: int) -> Column:
        def combine_adjacent(ngram_hashes: Column) -> Column:
            return F.transform(
                F.slice(ngram_hashes, width + 1, F.size(ngram_hashes)),
                lambda next_hash, i: F.xxhash64(ngram_hashes[i], next_hash),
            )

        return evaluate_once(hashes, combine_adjacent)

    window_hashes = double_window_width(
        double_window_width(
            double_window_width(F.transform(words, lambda word: F.xxhash64(word)), 1), 2
        ),
        4,
    )
    return (
        F.size(F.array_distinct(window_hashes)) <= F.size(words) - _REPEAT_WINDOW_WORDS
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows, sorting the windows so that duplicates are adjacent."""

    def make_window(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(words, start, _REPEAT_WINDOW_WORDS), " ").alias(
                "text"
            ),
            start.alias("start"),
        )

    def find_duplicates(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["text"].isin(
                F.get(sorted_windows, i - 1)["text"],
                F.get(sorted_windows, i + 1)["text"],
            )

        return F.filter(sorted_windows, is_duplicate)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                F.lit(_REPEAT_WINDOW_WORDS), start - F.get(starts, i - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - _REPEAT_WINDOW_WORDS + 1), make_window
    )
    return evaluate_once(
        F.sort_array(evaluate_once(F.sort_array(windows), find_duplicates)["start"]),
        count_covered_words,
    )


def _verdict_key(peer_cols: Sequence[str]) -> Column:
    return make_document_key("text", F.to_json(F.struct(*peer_cols)))


def _compute_verdicts(
    docs: DataFrame, peer_cols: Sequence[str], false_positive_rate: float
) -> DataFrame:
    keyed = docs.select(
        _verdict_key(peer_cols).alias("document"),
        F.struct(*peer_cols).alias("group"),
        "text",
    )
    counts = keyed.select(
        "document", "group", F.inline(F.array(text_counts(F.col("text"))))
    )
    vector = F.array(
        *[F.expr(statistic) / scale for statistic, scale in _STATISTICS.items()]
    )
    flagged = counts.withColumn("base_failed", F.expr(_BASE_FAILED))
    base_passed = ~F.col("base_failed")
    features = flagged.select(
        "document",
        "group",
        *_COUNT_COLUMNS,
        "base_failed",
        F.when(base_passed, vector).alias("vector")
    )
    distances = with_robust_distance(write_scratch_table(features)[0], len(_STATISTICS))
    threshold = chi_square_quantile(1 - false_positive_rate, len(_STATISTICS))
    return distances.withColumn("kept", base_passed & (F.col("distance") <= threshold))
