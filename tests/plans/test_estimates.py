"""Tests comparing approximate aggregation and search jobs with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from placewright import plans
from tests.awkward_tables import write_edge_case_tables
from tests.support import NOW, add_rows, collect_by_key, jaccard, query, trigram_set


@pytest.fixture(params=["sample", "awkward"])
def data(request, sample_data, tmp_path):
    return (
        sample_data if request.param == "sample" else write_edge_case_tables(tmp_path)
    )


def test_distinct_addresses(spark, data):
    exact = query(
        data,
        """SELECT (source_name, scrape_month), count(DISTINCT address)
           FROM (SELECT *, date_trunc('month', scraped_at)::DATE AS scrape_month FROM scraped_addresses)
           WHERE address IS NOT NULL GROUP BY ROLLUP (source_name, scrape_month)""",
    )
    estimates = {
        row[:2]: row.addresses
        for row in plans.approx_distinct_addresses(spark, data).collect()
    }
    assert estimates == pytest.approx(dict(exact.fetchall()), rel=0.03, abs=1)


def test_age_quantiles(spark, data):
    exact = query(
        data,
        f"""SELECT short_country, list_sort(list(floor(epoch(TIMESTAMP '{NOW}' - last_update_dttm))))
            FROM ref_location WHERE last_update_dttm IS NOT NULL GROUP BY 1""",
    ).fetchall()
    columns = ["locations", "p50_age_s", "p90_age_s", "p99_age_s"]
    estimates = collect_by_key(
        plans.approx_age_quantiles(spark, data), columns, "short_country"
    )
    assert len(estimates) == len(exact)
    for country, ages in exact:
        count, *quantiles = estimates[country]
        assert count == len(ages)
        for probability, age in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert age in ages
            assert bisect_right(ages, age) >= (probability - 0.01) * count
            assert bisect_left(ages, age) <= (probability + 0.01) * count


def test_frequent_addresses(spark, data):
    exact = query(
        data,
        """SELECT address, count(*) FROM scraped_addresses WHERE address IS NOT NULL
           GROUP BY address QUALIFY count(*) > 0.01 * sum(count(*)) OVER ()""",
    )
    assert collect_by_key(
        plans.frequent_addresses(spark, data), "estimated_rows", "address"
    ) == dict(exact.fetchall())


def test_fuzzy_matches_have_no_false_positives_and_high_recall(spark, data):
    rows = query(
        data,
        r"""SELECT location_hash, place_id, trim(regexp_replace(lower(location), '[^\p{L}\p{N}]+', ' ', 'g')) AS text
            FROM ref_location WHERE length(text) >= 3""",
    ).fetchall()
    trigrams = {key: trigram_set(text) for key, _, text in rows}
    place_ids = {key: place_id for key, place_id, _ in rows if place_id is not None}
    matchable = {
        key
        for key in trigrams.keys() - place_ids
        if any(
            jaccard(trigrams[key], trigrams[candidate]) >= 0.8
            for candidate in place_ids
        )
    }

    matches = collect_by_key(
        plans.fuzzy_cache_match(spark, data), ["donor_hash", "place_id", "similarity"]
    )
    assert matches.keys() <= matchable and len(matches) >= 0.98 * len(matchable) > 0
    for key, (candidate, place_id, similarity) in matches.items():
        assert place_id == place_ids[candidate]
        assert (
            similarity == pytest.approx(jaccard(trigrams[key], trigrams[candidate]))
            and similarity >= 0.8
        )


@pytest.mark.parametrize(
    "job",
    [
        plans.approx_distinct_addresses,
        plans.approx_age_quantiles,
        plans.frequent_addresses,
        plans.fuzzy_cache_match,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(
        spark, add_rows(tmp_path, ref_location=[], scraped_addresses=[])
    ).isEmpty()
