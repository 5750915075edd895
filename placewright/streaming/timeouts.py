"""Alerts for requests that time out without a result."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewright.functions.times import timestamp_literal, time_bucket
from placewright.operators.skew import salted_join
from placewright.schemas import FLAG, ID, KEY, TEXT, TIME, build_schema
from placewright.sources.workspace import Workspace
from placewright.streaming.monitors import read_event_stream
from placewright.streaming.runner import Stage, cached, run_stage

TIMEOUT = timedelta(minutes=10)

_SPAN_SCHEMA = build_schema(location_hash=TEXT, slot=ID, first_at=TIME, last_at=TIME)
_ALERT_SCHEMA = build_schema(
    message_id=ID, location_hash=TEXT, requested_at=TIME, deadline=TIME, answered=FLAG
)


def _timeout_slot(timestamp_col: str) -> Column:
    return time_bucket(F.col(timestamp_col), int(TIMEOUT.total_seconds()))


def result_spans(results: DataFrame) -> DataFrame:
    """Return the first and last result timestamps per key and `slot`, a time bucket of length `TIMEOUT`."""
    grouped = results.groupBy(KEY, _timeout_slot("sent_at").alias("slot"))
    return grouped.agg(
        F.min("sent_at").alias("first_at"), F.max("sent_at").alias("last_at")
    )


def with_answered(requests: DataFrame, spans: DataFrame) -> DataFrame:
    """Add `answered`, which is true if the key has a result between `requested_at` and `deadline`.

    That interval covers the rest of the request's time bucket and the start of the next. Only the last result in the
    former and the first in the latter matter, so a request joins at most one row however many results its key has.
    """
    candidate_bounds = spans.selectExpr(
        KEY,
        "stack(2, slot, last_at, NULL, slot - 1, NULL, first_at) AS (slot, last_in_slot, first_in_next)",
    )
    bounds = candidate_bounds.groupBy(KEY, "slot").agg(
        F.max("last_in_slot").alias("last_in_slot"),
        F.min("first_in_next").alias("first_in_next"),
    )
    bucketed_requests = requests.withColumn("slot", _timeout_slot("requested_at"))
    joined_df = salted_join(
        bucketed_requests, bounds, [KEY, "slot"], "left", spread_by=["message_id"]
    )
    return joined_df.withColumn(
        "answered",
        F.expr("(last_in_slot >= requested_at OR first_in_next <= deadline) IS TRUE"),
    )


def run_timeout_monitor(workspace: Workspace) -> DataFrame:
    """Maintain the `request_timeouts` table and return its open alerts.

    A request without a result is inserted immediately and is overdue once its deadline passes. A result sent by the
    deadline marks the row as answered, however late it arrives. Rows are keyed by `message_id`, so replays create
    no duplicates.
    """
    alert_table = workspace.table("request_timeouts", _ALERT_SCHEMA, "message_id")
    span_log = workspace.log("result_spans")

    def process_batch(batch_df: DataFrame, batch_name: str) -> dict[str, int]:
        with cached(batch_df) as events:
            earliest, latest = events.selectExpr("min(sent_at)", "max(sent_at)").first()
            if earliest is None:
                return {"changed": 0}
            span_log.append(result_spans(events.filter("kind = 'result'")), batch_name)
            start = timestamp_literal(earliest - TIMEOUT)
            end = timestamp_literal(latest + TIMEOUT)
            overlapping_spans = span_log.read(_SPAN_SCHEMA).filter(
                (F.col("last_at") >= start) & (F.col("first_at") <= end)
            )

            version = alert_table.open()
            open_alerts = version.rows.filter(
                ~F.col("answered") & F.col("requested_at").between(start, end)
            )
            request_events = events.filter("kind = 'request'").selectExpr(
                "message_id", KEY, "sent_at AS requested_at"
            )
            new_requests = request_events.withColumn(
                "deadline", F.col("requested_at") + TIMEOUT
            )
            requests = new_requests.selectExpr("*", "false AS entered").union(
                open_alerts.selectExpr(*new_requests.columns, "true")
            )
            return {
                "changed": version.upsert(
                    with_answered(requests, overlapping_spans).filter(
                        "answered = entered"
                    )
                )
            }

    run_stage(
        workspace,
        Stage("request_timeouts", read_event_stream(workspace), process_batch),
    )
    return alert_table.read().filter("NOT answered").drop("answered")
