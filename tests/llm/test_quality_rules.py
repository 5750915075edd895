"""Tests for quality rules, checked against Python counts and NumPy MCD. Low-quality text is deliberately corrupted."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from placewright.llm.corpus import WORD
from placewright.llm.quality_rules import drop_low_quality, evaluate_quality
from placewright.llm.robust import chi_square_quantile, with_robust_distance
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    random_text,
)
from tests.support import collect_by_key


def counted(text):
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def distinct_words(num_words):
    return " ".join(f"w{i}" for i in range(num_words))


def mcd_distances(points, support_fraction=0.75):
    """Return squared Mahalanobis distances for the best MCD fit over random starts, using exact concentration steps."""
    rng = np.random.default_rng(0)
    num_dims = points.shape[1]
    fits = []
    chi2_samples = np.sort(rng.chisquare(num_dims, 200_000))
    consistency_factor = (
        num_dims / chi2_samples[: int(support_fraction * len(chi2_samples))].mean()
    )
    for _ in range(20):
        support_indices = rng.choice(len(points), num_dims + 1, replace=False)
        for _ in range(20):
            covariance = consistency_factor * np.cov(
                points[support_indices].T, bias=True
            ) + np.eye(num_dims)
            deviations = points - points[support_indices].mean(axis=0)
            distances = (deviations @ np.linalg.inv(covariance) * deviations).sum(
                axis=1
            )
            support_indices = np.argsort(distances)[
                : int(support_fraction * len(points))
            ]
        fits.append((np.linalg.det(covariance), distances.tolist()))
    return min(fits)[1]


def test_counts_and_base_rules_on_edge_cases_and_boundary_values(spark):
    rng = random.Random(0)
    repeated_phrase = " ".join("abcdefghijklmno")
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "b\r\n", " \n"], k=rng.randrange(90)))
        for _ in range(200)
    ]
    texts += [distinct_words(19), distinct_words(20), "x " * 8, "x " * 9, "x " * 50_000]
    texts += [
        f"{repeated_phrase} {distinct_words(gap)} {repeated_phrase}" for gap in (69, 70)
    ]
    rows = list(enumerate(texts)) + EDGE_CASE_ROWS
    actual = evaluate_quality(make_documents_df(spark, rows)).collect()
    assert Counter(row[:7] for row in actual) == Counter(
        (row[0], *counted(row[1] or "")) for row in rows
    )
    assert all(
        row.kept is False if row.base_failed else row.kept is not None for row in actual
    )


def test_detects_outliers_relative_to_peer_group(spark):
    rng = random.Random(1)

    def make_tabular_text():
        return random_text(rng, 60).replace(" ", " | ")

    inliers = [
        (doc_id, random_text(rng, rng.randrange(20, 400)), "en", None)
        for doc_id in range(80)
    ]
    inliers += [
        (doc_id, make_tabular_text(), None, "en") for doc_id in range(80, 120)
    ] + [(None, make_tabular_text(), "en", "alone")]
    outliers = [
        (doc_id, make_tabular_text(), "en", None)
        for doc_id in [None, 0, *range(200, 215)]
    ]
    retained_rows = drop_low_quality(
        make_documents_df(spark, inliers + inliers[:1] + outliers)
    ).collect()
    assert Counter(row[:4] for row in retained_rows) == Counter(inliers + inliers[:1])
    assert_extra_columns_preserved(retained_rows)


def test_duplicated_low_quality_text_does_not_skew_source_baseline(spark):
    rng = random.Random(2)
    low_quality_text = random_text(rng, 60).replace(" ", " | ")
    rows = [
        (
            doc_id,
            random_text(rng, 100) if doc_id < 40 else low_quality_text,
            "en",
            "mirror",
        )
        for doc_id in range(200)
    ]
    assert collect_by_key(
        evaluate_quality(make_documents_df(spark, rows)), "kept", "doc_id"
    ) == {row[0]: row[1] != low_quality_text for row in rows}


def test_detects_correlation_outliers_without_masking(spark, as_if_large):
    rng = np.random.default_rng(1)
    points = 100 * rng.multivariate_normal(
        [5, 5, 0], [[1, 0.97, 0], [0.97, 1, 0], [0, 0, 1]], 1000
    )
    points[:150] = rng.normal([350, 650, 0], 20, (150, 3))
    rows = [
        (row_id, "one group", vector) for row_id, vector in enumerate(points.tolist())
    ]
    distances_df = with_robust_distance(
        spark.createDataFrame(rows, "id long, group string, vector array<double>"), 3
    )
    distances = np.array(
        [
            distance
            for _, distance in sorted(
                collect_by_key(distances_df, "distance", "id").items()
            )
        ]
    )
    assert distances == pytest.approx(mcd_distances(points), rel=0.15, abs=0.3)
    assert np.flatnonzero(
        distances > chi_square_quantile(1 - 1e-6, 3)
    ).tolist() == list(range(150))


def test_chi_square_quantiles_approximate_tabulated_values():
    assert [
        chi_square_quantile(level, 7) for level in (0.5, 0.975, 0.999)
    ] == pytest.approx([6.35, 16.01, 24.32], 0.01)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []
