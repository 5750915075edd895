"""Tests for the status, text, time and geospatial column expressions."""

import hashlib
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from placewright.functions.geo import checked_distance_m
from placewright.functions.status import is_pending
from placewright.functions.text import address_key, normalize_text, shape, trigrams
from placewright.functions.times import (
    timestamp_literal,
    hour_start,
    seconds_between,
    time_bucket,
)
from placewright.schemas import IN_PROCESS, KEY, LOCATION_SCHEMA
from tests.support import ago, answered, location, great_circle_distance_m


@pytest.mark.parametrize(
    ("strict", "expected"),
    [
        (False, {"new", "blank", "stale", "stale disabled", "stale claimed"}),
        (True, {"new", "blank", "stale"}),
    ],
)
def test_is_pending_selects_new_and_stale_rows(spark, strict, expected):
    rows = [
        location("new"),
        location("blank", enrichment_status=""),
        location("spaces", enrichment_status=" "),
        location("disabled", enrichment_enabled=False),
        location("no flag", enrichment_enabled=None),
        location("claimed", enrichment_status=IN_PROCESS),
        answered("on the limit", days_ago=30),
        answered("future", days_ago=-1),
        answered("stale", last_update_dttm=ago(days=30, microseconds=1)),
        answered("stale disabled", days_ago=31, enrichment_enabled=False),
        answered("stale claimed", days_ago=31, enrichment_status=IN_PROCESS),
    ]
    pending_df = spark.createDataFrame(rows, LOCATION_SCHEMA).filter(
        is_pending(ago(days=30), strict)
    )
    assert {row[KEY] for row in pending_df.collect()} == expected


def test_text_hash_normalization_shape_and_trigrams(spark):
    text = " 12,\u00a0RUE  Éloïse!\n"
    result_df = spark.range(1).select(
        address_key(F.lit(text)),
        normalize_text(F.lit(text)),
        shape(F.lit("TA5 5NA")),
        trigrams(F.lit("ab\U0001f3e0ab")),
    )
    assert result_df.first() == (
        hashlib.md5(text.encode()).hexdigest().upper(),
        "12 rue éloïse",
        "a9 9a",
        ["ab\U0001f3e0", "b\U0001f3e0a", "\U0001f3e0ab"],
    )


def test_time_arithmetic_ignores_dst_in_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_timestamp = timestamp_literal(datetime(2025, 3, 9, 2, 30, 0, 1))
    result_df = spark.range(1).select(
        hour_start(dst_gap_timestamp),
        seconds_between(
            timestamp_literal(datetime(2025, 3, 9)),
            timestamp_literal(datetime(2025, 3, 10)),
        ),
        time_bucket(timestamp_literal(datetime(1969, 12, 31, 23, 59, 59, 999_999)), 60),
    )
    assert result_df.first() == (datetime(2025, 3, 9, 2), 86_400, -1)


def test_distance_handles_antimeridian_poles_and_invalid_coordinates(spark):
    valid_pairs = [
        (0.0, 179.999, 0.0, -179.999),
        (89.999, 0.0, 89.999, 180.0),
        (90.0, 10.0, 90.0, 70.0),
    ]
    invalid_pairs = [(90.1, 0.0, 0.0, 0.0), (0.0, 0.0, 0.0, None)]
    pairs_df = spark.createDataFrame(
        valid_pairs + invalid_pairs, "a double, b double, c double, d double"
    )
    distances = [
        row[0]
        for row in pairs_df.select(checked_distance_m("a", "b", "c", "d")).collect()
    ]
    assert distances == pytest.approx(
        [great_circle_distance_m(pair[:2], pair[2:]) for pair in valid_pairs]
        + [None, None],
        abs=1e-6,
    )
