"""Tests comparing text similarity search with a brute-force, all-pairs reference."""

import random
import string

import pytest

from placewright.operators.similarity import find_similar_texts
from tests.support import collect_by_key, jaccard, trigram_set


def random_letters(rng, length):
    return "".join(rng.choices(string.ascii_lowercase, k=length))


def assert_finds_all_matches(spark, targets, candidates):
    def make_text_df(values):
        return spark.createDataFrame([(value,) for value in values], "text string")

    trigrams = {text: trigram_set(text) for text in targets + candidates}
    matchable = {
        text
        for text in targets
        if any(
            jaccard(trigrams[text], trigrams[candidate]) >= 0.8
            for candidate in candidates
        )
    }
    assert 0 < len(matchable) < len(targets)

    matches = collect_by_key(
        find_similar_texts(make_text_df(targets), make_text_df(candidates), 0.8),
        ["donor_text", "similarity"],
        "text",
    )
    assert matches.keys() == matchable
    for text, (candidate, similarity) in matches.items():
        assert (
            similarity == pytest.approx(jaccard(trigrams[text], trigrams[candidate]))
            and similarity >= 0.8
        )
    return matches


def test_matches_in_skewed_buckets_do_not_depend_on_bucket_size(
    spark, as_if_large, configure
):
    rng = random.Random(8)
    # Synthetic tenants of one building: similar enough to share buckets, but too different to match each other.
    tenants = [
        f"{random_letters(rng, 12)} holdings 38 busy drive hubton rt 61301 nowhere"
        for _ in range(340)
    ]
    misspelled = [f"{text[:5]}{text[6:]}" for text in tenants[:80]]
    targets = [*misspelled, *tenants[300:], "abc"]
    candidates = tenants[:300] + [f"{text} east" for text in tenants[:80]]
    split_bucket_matches = assert_finds_all_matches(spark, targets, candidates)
    configure({"spark.placewright.textsPerBucket": 1000})
    assert assert_finds_all_matches(spark, targets, candidates) == split_bucket_matches


def test_finds_matches_when_long_texts_saturate_bitmaps(spark):
    rng = random.Random(9)
    targets = [random_letters(rng, 3000) for _ in range(8)]
    above_threshold = [text[200:] + random_letters(rng, 200) for text in targets[1:]]
    below_threshold = [
        text + random_letters(rng, 1200) for text in targets for _ in range(6)
    ]
    assert_finds_all_matches(spark, targets, above_threshold + below_threshold)
