"""Tests for boilerplate removal, checked against exact distinct site counts per line."""

import random
from collections import Counter, defaultdict
from math import inf

import pytest

from placewright.llm.line_dedup import remove_boilerplate
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
)

WHITESPACE = " \t\r\x0b\x0c"


def reference_line_dedup(rows, min_sites, keep_first):
    sites_by_line = defaultdict(set)
    min_doc_id_by_line = defaultdict(lambda: inf)
    for doc_id, text, _, source in rows:
        for line in {line.strip(WHITESPACE) for line in (text or "").split("\n")} - {
            ""
        }:
            sites_by_line[line] |= {source} - {None}
            min_doc_id_by_line[line] = min(
                min_doc_id_by_line[line], inf if doc_id is None else doc_id
            )

    def should_keep(line, doc_id):
        return len(sites_by_line[line]) < min_sites or (
            keep_first and min_doc_id_by_line[line] == doc_id
        )

    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if should_keep(line.strip(WHITESPACE), doc_id)
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines) - len(
            retained_lines
        )


def assert_dedup_matches_reference(spark, rows, min_sites, keep_first, **options):
    actual = remove_boilerplate(
        make_documents_df(spark, rows),
        min_sites=min_sites,
        keep_first=keep_first,
        **options,
    ).collect()
    expected = Counter(reference_line_dedup(rows, min_sites, keep_first))
    assert (
        Counter((row.doc_id, row.text, row.n_removed_lines) for row in actual)
        == expected
    )
    assert any(row.n_removed_lines for row in actual)
    assert_extra_columns_preserved(actual)


@pytest.mark.parametrize("keep_first", [False, True])
def test_removes_lines_by_distinct_site_count_not_occurrence_count(spark, keep_first):
    rows = [
        (1, "Home\n\nfirst\nHome", None, "a"),
        (2, " Home\r\n\nsecond\non two sites\n", None, "b"),
        *[(3, "Home", None, "c")] * 2,
        (None, "Home\nhome\non two sites", None, None),
        (4, "Home\nkept\n" * 30_000, None, "c"),
        *[
            (doc_id, "on two sites\n\nof one site", None, "a")
            for doc_id in range(10, 40)
        ],
    ]
    assert_dedup_matches_reference(spark, rows + EDGE_CASE_ROWS, 3, keep_first)


def test_results_are_exact_near_threshold_with_low_precision_sketches(
    spark, as_if_large
):
    rng = random.Random(0)
    lines_by_site = defaultdict(list)
    for num_sites in [1, 5, *range(30, 51), 200]:
        for site in rng.sample(range(200), num_sites):
            lines_by_site[site].append(f"on {num_sites} sites")
    rows = [
        (site, "\n".join(lines), None, f"site {site}")
        for site, lines in lines_by_site.items()
    ]
    assert_dedup_matches_reference(spark, rows, 40, keep_first=False, precision=4)


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(make_documents_df(spark, [])).collect() == []
