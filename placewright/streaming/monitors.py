"""Streaming aggregations over the topics, persisted to tables.

None uses a watermark, so late messages are always counted; state is one small row per hour, window or key.
Each writes totals rather than increments, so replaying a batch is idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placewright.functions.json_text import variant_type
from placewright.functions.times import hour_start
from placewright.operators.messages import message_events, get_valid_results
from placewright.operators.skew import narrow_to
from placewright.schemas import COMPLETE, IN_PROCESS, KEY
from placewright.scratch import materialize, materialize_with_count
from placewright.sources.workspace import Workspace
from placewright.streaming.runner import Stage, run_stage

OUTAGE_MIN_RESULTS = 5
OUTAGE_EMPTY_RATIO = 0.8
# Each shuffle partition adds a state store and an output file per batch. A few suffice for one row per hour or window.
_TIMELINE_PARTITIONS = 4


def read_event_stream(workspace: Workspace) -> DataFrame:
    """Read the request and result topics as a single stream of `message_events`."""
    return message_events(
        workspace.stream("request_messages"), workspace.stream("result_messages")
    )


def maintain_hourly_counters(workspace: Workspace) -> DataFrame:
    """Maintain and return a table of `hourly_counts` with their backlog. A late message changes all later backlogs."""
    hourly_df = hourly_counts(read_event_stream(workspace))
    table = workspace.table(
        "hourly_counters",
        hourly_df.withColumn("backlog", F.col("queued")).schema,
        "hour_start",
    )

    def write_updates(updates: DataFrame) -> int:
        version = table.open()
        updates = materialize(updates)
        same_hour = version.rows["hour_start"].eqNullSafe(updates["hour_start"])
        unchanged_df = version.rows.join(updates, same_hour, "left_anti").drop(
            "backlog"
        )
        return version.replace(with_backlog(updates.union(unchanged_df)))

    _maintain_timeline(workspace, "hourly_counters", hourly_df, write_updates)
    return table.read()


def maintain_outage_windows(workspace: Workspace) -> DataFrame:
    """Maintain and return a table of `outage_windows`."""
    windows = outage_windows(workspace.stream("result_messages"))
    table = workspace.table("outage_windows", windows.schema, "window_start")
    _maintain_timeline(
        workspace,
        "outage_windows",
        windows,
        lambda updates: table.open().upsert(updates),
    )
    return table.read()


def _maintain_timeline(
    workspace: Workspace,
    name: str,
    aggregated_df: DataFrame,
    write: Callable[[DataFrame], int],
) -> None:
    stage = Stage(
        name,
        aggregated_df,
        lambda updates, _: {"updated": write(updates)},
        "update",
        _TIMELINE_PARTITIONS,
    )
    run_stage(workspace, stage)


def maintain_location_state(workspace: Workspace) -> DataFrame:
    """Maintain and return a table with the `current_state` of all locations.

    Each batch upserts the keys it has messages for. The table is fully rewritten once per run, to pick up new
    locations, and after each reset, which can affect any row.
    """
    # Resets pass through the aggregation with a null key, so a reset alone is enough to trigger a batch.
    resets = workspace.stream("status_resets").selectExpr("'reset' AS kind")
    activity_stream = key_activity(
        read_event_stream(workspace).unionByName(resets, allowMissingColumns=True)
    )
    activity_table = workspace.table("key_activity", activity_stream.schema, KEY)

    def compute_state(locations: DataFrame, activity: DataFrame) -> DataFrame:
        return current_state(locations, activity, workspace.read("status_resets"))

    state_table = workspace.table(
        "location_state",
        compute_state(workspace.locations(), activity_table.read()).schema,
        KEY,
    )
    initial_version = state_table.open().number

    def rebuild_state() -> int:
        return state_table.open().replace(
            compute_state(workspace.locations(), activity_table.read())
        )

    def process_batch(batch_df: DataFrame, _: str) -> dict[str, int]:
        batch_df, was_reset = materialize_with_count(batch_df, f"{KEY} IS NULL")
        updates = batch_df.filter(F.col(KEY).isNotNull())
        update_count = activity_table.open().upsert(updates)
        if was_reset or state_table.open().number == initial_version:
            return {"updated": rebuild_state()}
        affected_locations = narrow_to(
            workspace.locations(), updates, KEY, update_count
        ).join(updates, KEY, "left_semi")
        return {
            "updated": state_table.open().upsert(
                compute_state(affected_locations, updates)
            )
        }

    if workspace.settings.follow:
        rebuild_state()
    run_stage(
        workspace, Stage("location_state", activity_stream, process_batch, "update")
    )
    if state_table.open().number == initial_version:
        rebuild_state()
    return state_table.read()


def hourly_counts(events: DataFrame) -> DataFrame:
    """Count requests, results and rejected messages per clock hour."""
    return events.groupBy(hour_start(F.col("sent_at")).alias("hour_start")).agg(
        F.expr("count_if(kind = 'request') AS queued"),
        F.expr("count_if(kind = 'result') AS returned"),
        F.expr("count_if(kind = 'rejected') AS rejected"),
    )


def with_backlog(hourly_df: DataFrame) -> DataFrame:
    """Add `backlog`, the running total of requests minus results. The unpartitioned window has only one row per hour."""
    return hourly_df.withColumn(
        "backlog", F.sum(F.expr("queued - returned")).over(Window.orderBy("hour_start"))
    )


def outage_windows(result_messages: DataFrame) -> DataFrame:
    """Compute the share of empty results and an alert flag over 60-minute windows that slide every 15 minutes."""
    result_count = F.col("message.result_count")
    is_empty = ~variant_type(result_count).isin("STRING", "BOOLEAN") & (
        result_count.try_cast("double") == 0
    )
    return (
        get_valid_results(result_messages, result_count="variant")
        .select("sent_at", is_empty.alias("empty"))
        .groupBy(F.window("sent_at", "60 minutes", "15 minutes"))
        .agg(F.count("*").alias("results"), F.count_if("empty").alias("empty_results"))
        .selectExpr("window.start AS window_start", "results", "empty_results")
        .withColumn("empty_share", F.expr("empty_results / results"))
        .withColumn(
            "alert",
            (F.col("results") >= OUTAGE_MIN_RESULTS)
            & (F.col("empty_share") >= OUTAGE_EMPTY_RATIO),
        )
    )


def key_activity(events: DataFrame) -> DataFrame:
    """Return the count and latest timestamp of requests and of results for each key."""
    return (
        events.filter("kind <> 'rejected'")
        .groupBy(KEY)
        .agg(
            F.expr("count_if(kind = 'request') AS requests"),
            F.expr("count_if(kind = 'result') AS results"),
            F.expr("max(if(kind = 'request', sent_at, NULL)) AS last_request_at"),
            F.expr("max(if(kind = 'result', sent_at, NULL)) AS last_result_at"),
        )
    )


def current_state(
    locations: DataFrame, activity: DataFrame, resets: DataFrame
) -> DataFrame:
    """Return each location's status after applying all requests, results and resets in event-time order.

    Only a key's latest message and the latest reset affect the status, so no sort is needed. Events with equal
    timestamps apply in the order request, result, reset.
    """
    status_expr = f"""
        CASE WHEN last_result_at >= coalesce(last_request_at, last_result_at) THEN '{COMPLETE}'
             WHEN last_request_at IS NOT NULL THEN if(last_reset_at >= last_request_at, NULL, '{IN_PROCESS}')
             WHEN enrichment_status = '{IN_PROCESS}' AND last_reset_at IS NOT NULL THEN NULL
             ELSE enrichment_status END"""
    return (
        locations.join(activity, KEY, "left")
        .withColumn("last_reset_at", resets.select(F.max("reset_at")).scalar())
        .selectExpr(
            KEY,
            f"{status_expr} AS enrichment_status",
            "coalesce(last_result_at, last_update_dttm) AS last_update_dttm",
            "coalesce(requests, 0) AS requests",
            "coalesce(results, 0) AS results",
        )
    )
