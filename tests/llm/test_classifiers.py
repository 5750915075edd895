"""Tests for toxicity and quality ordinal regression, using invented insults and deliberately corrupted text."""

import random
from collections import Counter

import numpy as np
import pytest

from placewright.llm.fitting import SampleLimits, draw_sample, minimize
from placewright.llm.ordinal import negative_log_likelihood
from placewright.llm.quality_classifier import fit_quality, grade_quality
from placewright.llm.toxicity import drop_toxic, fit_severity, grade_severity
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    random_text,
)

INSULTS = ["", "grumblewit", "snarkface", "vileblot"]


def abusive(chance, severity):
    return f"{random_text(chance, 30)} {INSULTS[severity]}{chance.choice(['', 's', 'ish'])} {random_text(chance, 30)}"


def corrupted(chance, grade):
    """Generate text with words uppercased and suffixed with "!!": none at grade 5, about half at 3, all at 1."""
    words = random_text(chance, 80).split()
    return " ".join(
        f"{word.upper()}!!" if chance.random() < (5 - grade) / 4 else word
        for word in words
    )


def make_rated_documents(spark, generate_text, grades, seed):
    rng = random.Random(seed)
    ratings = list(enumerate(grades))
    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(rng, grade)) for doc_id, grade in ratings]
    )
    return docs_df, spark.createDataFrame(
        [*ratings, (None, 1), (0, None), (-1, 1)], "doc_id long, grade int"
    )


@pytest.fixture(scope="module")
def severity_model(spark):
    return fit_severity(
        *make_rated_documents(spark, abusive, [0, 0, 0, 0, 1, 2, 3] * 40, seed=0),
        "grade",
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    return fit_quality(
        *make_rated_documents(spark, corrupted, [1, 3, 5] * 60, seed=0), "grade"
    )


def test_negative_log_likelihood_and_gradients_match_numerical_reference():
    scores = np.array([-3.0, 0.2, 0.5, 4.0, 1.0])
    thresholds = np.array([-1.0, 0.0, 2.0])
    levels = np.array([0, 1, 2, 3, 0])
    weights = np.array([1.0, 2.0, 1.0, 0.5, 1.0])

    def reference_loss(params):
        cumulative_probs = 1 / (1 + np.exp(params[:5, None] - params[5:]))
        return -weights @ np.log(
            np.diff(cumulative_probs, prepend=0, append=1)[np.arange(5), levels]
        )

    params = np.append(scores, thresholds)
    loss, score_grad, threshold_grad = negative_log_likelihood(
        scores, thresholds, levels, weights
    )
    assert loss == pytest.approx(reference_loss(params))
    numerical_grad = [
        (reference_loss(params + step) - reference_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(8)
    ]
    assert np.append(score_grad, threshold_grad) == pytest.approx(
        numerical_grad, abs=1e-6
    )


def test_l1_penalty_shrinks_coefficients_to_exactly_zero():
    target = np.array([3.0, 0.5, -2.0, 0.5])
    solution = minimize(
        lambda x: (((x - target) ** 2).sum() / 2, x - target),
        -target,
        50,
        np.array([1, 1, 1, 0]),
    )
    assert solution == pytest.approx([2, 0, -1, 0.5], abs=1e-3) and solution[1] == 0


def test_sample_is_bounded_stratified_and_independent_of_partitioning(spark):
    docs_df, ratings_df = make_rated_documents(
        spark, abusive, [0] * 300 + [1] * 5, seed=1
    )
    sample = draw_sample(docs_df, ratings_df, "grade", SampleLimits(rows=40))
    # One of the 40 sampled ratings has no matching document.
    assert Counter(sample.labels) == {0: 34, 1: 5}
    assert sample.weights[sample.labels == 0].sum() == pytest.approx(300)
    byte_limited_sample = draw_sample(
        docs_df.repartition(3),
        ratings_df.repartition(2),
        "grade",
        SampleLimits(bytes=5000),
    )
    texts = byte_limited_sample.texts.to_pylist()
    assert 4000 < sum(map(len, texts)) <= 5000 and set(texts) < set(
        sample.texts.to_pylist()
    )


def test_predicts_severity_of_held_out_texts(spark, severity_model):
    grades = [0, 1, 2, 3] * 25
    rows = grade_severity(
        make_rated_documents(spark, abusive, grades, seed=2)[0],
        severity_model,
        toxic_from=2,
    ).collect()
    assert severity_model.thresholds == sorted(severity_model.thresholds)
    assert [round(row.expected_severity) for row in rows] == grades
    assert [row.kept for row in rows] == [grade < 2 for grade in grades]


def test_drops_long_text_with_toxic_ending_and_keeps_edge_case_rows(
    spark, severity_model
):
    non_toxic_rows = drop_toxic(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, f"{LONG_TEXT} VILEBLOTTED!")]),
        severity_model,
    ).collect()
    assert [row[:4] for row in non_toxic_rows] == EDGE_CASE_ROWS
    assert_extra_columns_preserved(non_toxic_rows)


def test_distinguishes_nearby_insults_from_benign_words_with_same_prefix(spark):
    def generate_text(chance, is_toxic):
        first, second = (
            f"grumble{random_text(chance, 2).replace(' ', '')}" for _ in range(2)
        )
        gap = 10 if is_toxic else 150
        return f"{first} {random_text(chance, gap)} {second} {random_text(chance, 150 - gap)}"

    grades = [0, 0, 0, 1] * 40
    model = fit_severity(
        *make_rated_documents(spark, generate_text, grades, seed=0), "grade"
    )
    rows = grade_severity(
        make_rated_documents(spark, generate_text, grades, seed=1)[0], model
    ).collect()
    assert [row.kept for row in rows] == [not grade for grade in grades]


def test_predicts_quality_grade_of_held_out_texts(spark, quality_model):
    grades = [1, 3, 5] * 30
    rows = grade_quality(
        make_rated_documents(spark, corrupted, grades, seed=3)[0],
        quality_model,
        least_grade=4,
    ).collect()
    assert [row.expected_grade for row in rows] == pytest.approx(grades, abs=0.9)
    assert [row.kept for row in rows] == [grade >= 4 for grade in grades]


def test_assigns_quality_grade_to_edge_case_rows(spark, quality_model):
    rows = grade_quality(
        make_documents_df(spark, EDGE_CASE_ROWS), quality_model, least_grade=3
    ).collect()
    assert [row[:4] for row in rows] == EDGE_CASE_ROWS
    assert all(
        1 <= row.expected_grade <= 5 and 0 <= row.tail_probability <= 1 for row in rows
    )
    assert len({row.expected_grade for row in rows if not row.text}) == 1
    assert_extra_columns_preserved(rows, "kept")


@pytest.mark.parametrize(
    ("fit", "grade"), [(fit_severity, grade_severity), (fit_quality, grade_quality)]
)
def test_keeps_all_rows_when_training_data_is_empty_or_blank(spark, fit, grade):
    blank_df, ratings_df = make_rated_documents(spark, lambda *_: "", [0, 1], seed=0)
    for docs_df in (make_documents_df(spark, []), blank_df):
        model = fit(docs_df, ratings_df.filter("doc_id >= 0"), "grade")
        assert [row.kept for row in grade(blank_df, model).collect()] == [True, True]
    assert grade(make_documents_df(spark, []), model).collect() == []
