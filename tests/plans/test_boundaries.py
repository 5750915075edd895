"""Boundary tests with hand-computed results for rows on either side of each rule's threshold."""

from datetime import date

import pytest

from placewright import plans
from placewright.schemas import COMPLETE, KEY
from tests.support import (
    NOW,
    add_rows,
    ago,
    answered,
    collect_by_key,
    location,
    make_request,
    make_result,
)


def collect_keys(df):
    return {row[KEY] for row in df.collect()}


def test_null_empty_and_differently_cased_statuses_are_counted_separately(
    spark, tmp_path
):
    statuses = [None, None, "", " ", COMPLETE, COMPLETE, COMPLETE, "complete"]
    rows = [
        location(str(i), enrichment_status=status) for i, status in enumerate(statuses)
    ]
    report_df = plans.status_report(spark, add_rows(tmp_path, ref_location=rows))
    assert dict(report_df.collect()) == {
        None: 2,
        "": 1,
        " ": 1,
        COMPLETE: 3,
        "complete": 1,
    }


@pytest.mark.parametrize(
    ("job", "days"), [(plans.pending_locations, 30), (plans.queue_yearly_refresh, 360)]
)
def test_row_is_stale_only_past_age_threshold(spark, tmp_path, job, days):
    rows = [
        answered("at the limit", days_ago=days),
        answered(
            "just past",
            last_update_dttm=ago(days=days, microseconds=1),
            enrichment_enabled=False,
        ),
        location("empty status", enrichment_status=""),
        location("blank status", enrichment_status=" "),
        location("no flag", enrichment_enabled=None),
    ]
    assert collect_keys(job(spark, add_rows(tmp_path, ref_location=rows))) == {
        "just past",
        "empty status",
    }


def test_first_cycle_has_360_rows_and_later_cycles_have_120(spark, tmp_path):
    rows = [location(f"{i:03d}") for i in range(1, 482)]
    schedule = collect_by_key(
        plans.release_schedule(spark, add_rows(tmp_path, ref_location=rows)),
        ["cycle", "release_at"],
    )
    expected = [
        (0, NOW),
        (1, ago(seconds=-5)),
        (1, ago(seconds=-5)),
        (2, ago(seconds=-10)),
    ]
    assert [schedule[key] for key in ("360", "361", "480", "481")] == expected


def test_gap_of_exactly_one_minute_does_not_split_burst(spark, tmp_path):
    timestamps = [NOW, NOW, ago(seconds=60), ago(seconds=120, microseconds=1)]
    data = add_rows(
        tmp_path,
        request_messages=[
            make_request(i, "a", sent_at) for i, sent_at in enumerate(timestamps)
        ],
    )
    assert plans.resend_bursts(spark, data).collect() == [
        ("a", ago(seconds=60), NOW, 3, 2)
    ]


def test_load_window_excludes_requests_sent_exactly_five_seconds_earlier(
    spark, tmp_path
):
    timestamps = (
        [ago(seconds=5)] * 3 + [ago(seconds=5, microseconds=-1)] * 118 + [NOW] * 2
    )
    data = add_rows(
        tmp_path,
        request_messages=[
            make_request(i, "a", sent_at) for i, sent_at in enumerate(timestamps)
        ],
    )
    usage = collect_by_key(
        plans.daily_call_usage(spark, data),
        ["requests", "repeats", "peak_load", "over_limit"],
        "call_date",
    )
    assert usage == {
        date(2025, 2, 28): (121, 120, 121, 118),
        date(2025, 3, 1): (2, 1, 120, 0),
    }


def test_token_overlap_of_exactly_one_quarter_is_not_flagged(spark, tmp_path):
    rows = [
        answered("quarter", location="A, b c d d", formatted_address="a v w x y z"),
        answered("fifth", location="a b c d e", formatted_address="a v w x y z"),
        answered("no words", location="--", formatted_address="a"),
    ]
    assert collect_by_key(
        plans.doubtful_matches(spark, add_rows(tmp_path, ref_location=rows)), "overlap"
    ) == {"fifth": 0.2}


def test_result_is_on_time_from_zero_to_ten_minutes_after_request_inclusive(
    spark, tmp_path
):
    delays_us = {
        "before": -1,
        "at once": 0,
        "in time": 600_000_000,
        "late": 600_000_001,
    }
    data = add_rows(
        tmp_path,
        request_messages=[make_request(i, key) for i, key in enumerate(delays_us)],
        result_messages=[
            make_result(i, key, ago(microseconds=-delays_us[key]))
            for i, key in enumerate(delays_us)
        ],
    )
    assert collect_keys(plans.request_timeouts_stream(spark, data)) == {
        "before",
        "late",
    }
    assert collect_by_key(
        plans.request_latency(spark, data), "latency_us"
    ) == delays_us | {"before": None}


def test_completeness_counts_whitespace_but_not_empty_strings(spark, tmp_path):
    routes = [None, "", " ", "Elm", "Elm"]
    rows = [answered(str(i), long_route=route) for i, route in enumerate(routes)]
    report_df = plans.column_completeness(spark, add_rows(tmp_path, ref_location=rows))
    assert collect_by_key(
        report_df, ["locations", "filled", "distinct_values"], "column_name"
    )["long_route"] == (5, 3, 2)
