"""Tests for language identification, using three synthetic languages with overlapping alphabets."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from placewright.llm.chain import ChainPosterior
from placewright.llm.language_id import fit_languages, predict_languages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    random_text,
    make_vocabulary,
)

ALPHABETS = {"aa": "aeiklmnpst", "bb": "aouklmrstz", "cc": "eiuбвгдмнт"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labelled_texts = [
        (random_text(rng, 40, make_vocabulary(0, letters)), lang)
        for lang, letters in list(ALPHABETS.items()) * 20
    ]
    invalid_examples = [(None, "aa"), ("12 34", "dd"), ("no label", None)]
    rows = [
        (doc_id, *row) for doc_id, row in enumerate(labelled_texts + invalid_examples)
    ]
    return fit_languages(make_documents_df(spark, rows), training_words=6000)


def make_unseen_text(rng, lang, num_words):
    return random_text(rng, num_words, make_vocabulary(1, ALPHABETS[lang]))


@pytest.mark.parametrize("stickiness", [0, 12])
def test_forward_backward_matches_brute_force_path_enumeration(stickiness):
    rng = np.random.default_rng(0)
    bounds = [0, 1, 9, 12, 19]
    emissions = rng.normal(size=(3, 19))
    transitions = rng.normal(size=(3, 3)) + stickiness * np.eye(3)
    marginals = np.zeros((3, 19))
    transition_counts = np.zeros((3, 3))
    log_partition = 0
    for start, end in pairwise(bounds):
        paths = np.array(list(product(range(3), repeat=end - start)))
        positions = np.arange(start, end)
        weights = np.exp(
            emissions[paths, positions].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        log_partition += np.log(weights.sum())
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[path, positions] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    posterior = ChainPosterior(emissions, transitions, np.isin(np.arange(19), bounds))
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.expected_transitions() == pytest.approx(transition_counts)
    assert posterior.log_partition() == pytest.approx(log_partition)


def test_learned_transitions_favour_same_language(model):
    assert model.languages == list(ALPHABETS)
    assert model.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_predicts_language_of_unseen_words_regardless_of_row_metadata(spark, model):
    rng = random.Random(1)
    languages = list(ALPHABETS) * 30
    rows = [
        (doc_id, make_unseen_text(rng, lang, 8), "aa", "aa")
        for doc_id, lang in enumerate(languages)
    ]
    assert [
        row.lang_pred
        for row in predict_languages(make_documents_df(spark, rows), model).collect()
    ] == languages


def test_segments_code_switched_text_into_language_spans(spark, model):
    rng = random.Random(2)
    segments = [
        (lang, make_unseen_text(rng, lang, num_words))
        for lang, num_words in [("aa", 10), ("cc", 30), ("bb", 10)]
    ]
    text = "\U0001f3e0 " + ", 42\n".join(segment for _, segment in segments)
    row = predict_languages(make_documents_df(spark, [(1, text)]), model).first()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == segments
    assert (row.lang_pred, row.score) == ("cc", pytest.approx(0.6, abs=0.03))


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = predict_languages(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "́", None, None)]), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
    assert_extra_columns_preserved(rows, "score")


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "one", "aa")], ("aa", 1))]
)
def test_handles_empty_or_single_language_training_data(spark, rows, expected):
    model = fit_languages(make_documents_df(spark, rows))
    assert (
        predict_languages(make_documents_df(spark, [(1, "text")]), model)
        .select("lang_pred", "score")
        .first()
        == expected
    )
    assert predict_languages(make_documents_df(spark, []), model).collect() == []
