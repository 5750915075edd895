"""Tests for joining scraped records to their locations. All addresses are synthetic."""

import hashlib
from collections import Counter

import pytest

from placewright.operators.scraped import join_records_to_locations
from placewright.schemas import KEY
from tests.support import explain_plan


@pytest.fixture
def scraped(spark):
    rows = [
        (1, "known"),
        (1, "known"),
        (1, "unknown"),
        (2, None),
        (2, None),
        (3, ""),
        (None, "known"),
    ]
    return spark.createDataFrame(rows, "record_id long, address string")


@pytest.fixture
def locations(spark):
    return spark.createDataFrame(
        [(hashlib.md5(b"known").hexdigest().upper(), "p"), (None, "q")],
        [KEY, "place_id"],
    )


@pytest.mark.parametrize("columns", [["record_id"], ["record_id", "address"]])
def test_removes_only_exact_duplicates(scraped, locations, as_if_large, columns):
    joined_df = join_records_to_locations(scraped, columns, locations, "left")
    assert joined_df.columns == [KEY, *columns, "place_id"]
    actual = Counter((row.record_id, row.place_id) for row in joined_df.collect())
    assert actual == Counter([(1, "p"), (1, None), (2, None), (3, None), (None, "p")])


def test_deduplication_shuffle_excludes_join_key(scraped, locations, as_if_large):
    plan = explain_plan(
        join_records_to_locations(scraped, scraped.columns, locations, "left")
    )
    shuffles = [
        line for line in plan.splitlines() if "Exchange" in line and "record_id" in line
    ]
    assert len(shuffles) == 1 and KEY not in shuffles[0]
