"""Tests that topic monitors produce the same results regardless of batching, late arrival or replay."""

from dataclasses import replace

import pytest
from pyspark.sql.streaming import StreamingQuery

from placewright import plans
from placewright.schemas import COMPLETE, ID, IN_PROCESS, KEY, TEXT, TIME, build_schema
from placewright.session import get_shuffle_partitions
from placewright.sources.stored_table import TableVersion
from placewright.sources.topics import FolderTopic
from placewright.sources.workspace import Workspace
from tests.support import (
    add_rows,
    ago,
    assert_matches_sql,
    collect_by_key,
    location,
    make_message,
    make_request,
    make_result,
    stopped_after,
)

MONITORS = [
    plans.hourly_counters_stream,
    plans.lifecycle_replay,
    plans.outage_alerts_stream,
    plans.request_timeouts_stream,
]


@pytest.mark.parametrize("monitor", MONITORS, ids=lambda monitor: monitor.__name__)
def test_late_and_replayed_messages_are_counted_once(
    spark, settings, tmp_path, monitor
):
    data_dir = add_rows(
        tmp_path,
        ref_location=[location(key) for key in "abcd"],
        status_resets=[{"reset_id": 1, "reset_at": ago(days=2)}],
        request_messages=[
            make_request(1, "a", ago(days=9)),
            make_request(2, "b"),
            make_message(3, None),
        ],
        result_messages=[
            make_result(1, "c", ago(days=5)),
            make_result(2, "d", result_count=0),
        ],
    )
    with stopped_after(TableVersion, "_commit"):
        monitor(spark, data_dir, settings)
    monitor(spark, data_dir, settings)
    add_rows(
        data_dir,
        request_messages=[
            make_request(4, "c", ago(days=5, minutes=10)),
            make_request(5, "b", ago(days=9)),
        ],
        result_messages=[
            make_result(3, "a", ago(days=9, minutes=-10)),
            make_result(4, "c", ago(days=5), result_count=0),
        ],
    )
    assert assert_matches_sql(spark, monitor, data_dir, settings) > 0


@pytest.fixture
def follow(spark, settings, monkeypatch, tmp_path):
    """Return a function that runs a monitor in follow mode and passes its active query and workspace to a callback."""

    def run_monitor(monitor, callback):
        follow_settings = replace(settings, follow=True, sleep_interval=0.2)
        workspace = Workspace(spark, tmp_path, follow_settings)
        monkeypatch.setattr(
            StreamingQuery, "awaitTermination", lambda query: callback(query, workspace)
        )
        monitor(spark, tmp_path, follow_settings)

    return run_monitor


def drain_stream(query):
    query.processAllAvailable()
    query.processAllAvailable()


def test_running_stream_updates_state_from_messages_and_resets(follow, tmp_path):
    rows = [location(key) for key in "abc"]
    requests = [make_request(1, "a", ago(days=1)), make_request(2, "b", ago(days=1))]
    add_rows(
        tmp_path,
        ref_location=rows,
        status_resets=[],
        request_messages=requests,
        result_messages=[],
    )

    def check_state_updates(query, workspace):
        def get_statuses():
            drain_stream(query)
            table = workspace.table(
                "location_state",
                build_schema(location_hash=TEXT, enrichment_status=TEXT),
                KEY,
            )
            return collect_by_key(table.read(), "enrichment_status")

        assert get_statuses() == {"a": IN_PROCESS, "b": IN_PROCESS, "c": None}
        add_rows(tmp_path, result_messages=[make_result(1, "a")])
        assert get_statuses() == {"a": COMPLETE, "b": IN_PROCESS, "c": None}
        add_rows(tmp_path, status_resets=[{"reset_id": 1, "reset_at": ago(hours=1)}])
        assert get_statuses() == {"a": COMPLETE, "b": None, "c": None}

    follow(plans.lifecycle_replay, check_state_updates)


def test_running_stream_stores_backlog_without_changing_session_config(
    spark, follow, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": 7})
    add_rows(
        tmp_path,
        request_messages=[make_request(1, "a", ago(hours=1))],
        result_messages=[],
    )

    def check_backlog_and_config(query, workspace):
        drain_stream(query)
        add_rows(tmp_path, request_messages=[make_request(2, "late", ago(hours=3))])
        drain_stream(query)
        table = workspace.table(
            "hourly_counters", build_schema(hour_start=TIME, backlog=ID), "hour_start"
        )
        assert collect_by_key(table.read(), "backlog", "hour_start") == {
            ago(hours=3): 1,
            ago(hours=1): 2,
        }
        assert get_shuffle_partitions(spark) == 7

    follow(plans.hourly_counters_stream, check_backlog_and_config)


def test_key_is_forwarded_once_per_hour_across_restarts(spark, settings, tmp_path):
    data_dir = add_rows(
        tmp_path,
        request_messages=[
            make_request(1, "a", ago(days=9)),
            make_request(2, "a"),
            make_request(3, "a"),
        ],
    )
    with stopped_after(FolderTopic, "forward"):
        plans.suppress_resends_stream(spark, data_dir, settings)
    add_rows(
        data_dir,
        request_messages=[
            make_request(4, "a", ago(days=9, minutes=-59)),
            make_request(5, "a", ago(seconds=1)),
        ],
    )

    forwarded_df = plans.suppress_resends_stream(spark, data_dir, settings)
    assert set(collect_by_key(forwarded_df, "hour_start", "message_id")) == {1, 2, 5}
    topic = Workspace(spark, data_dir, settings).sink("forwarded_requests")
    assert set(collect_by_key(topic.read(), "payload", "message_id")) == {1, 2, 5}
