"""Batch analyses of the message logs, based on event time (`sent_at`) rather than arrival order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placewright.functions.times import timestamp_literal, seconds_between, time_bucket
from placewright.operators.messages import (
    message_events,
    get_valid_requests,
    get_valid_results,
)
from placewright.operators.ordered import with_running_values
from placewright.operators.skew import broadcast_if_small
from placewright.schemas import KEY
from placewright.scratch import materialize
from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.workspace import Workspace

BURST_GAP_S = 60


def answer_history(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Publish an SCD Type 2 history of each key's place and address, which the location table overwrites."""
    workspace = Workspace(spark, data_dir, settings)
    decoded = get_valid_results(
        workspace.read_spread("result_messages"),
        place_id="string",
        formatted_address="string",
    )
    response = F.struct("message.place_id", "message.formatted_address").alias("answer")
    results = materialize(decoded.select(KEY, "sent_at", "message_id", response))
    numbered = with_running_values(
        results,
        [KEY],
        ["sent_at", "message_id"],
        totals={"position": F.lit(1)},
        previous={"before": F.col("answer")},
    )
    # Each version spans two consecutive boundaries. A boundary is a response change or the end of the key's results.
    changes = numbered.filter("NOT (answer <=> before)").select(
        KEY, "position", "sent_at", "answer"
    )
    end_markers = results.groupBy(KEY).agg((F.count("*") + 1).alias("position"))
    boundaries = with_running_values(
        changes.unionByName(end_markers, allowMissingColumns=True),
        [KEY],
        ["position"],
        totals={"boundary_no": F.lit(1)},
        previous={"opening": F.struct("position", "sent_at", "answer")},
    )
    history = boundaries.filter("opening IS NOT NULL").selectExpr(
        KEY,
        "int(boundary_no - 1) AS version_no",
        "opening.answer.*",
        "opening.sent_at AS valid_from",
        "sent_at AS valid_to",
        "position - opening.position AS messages",
    )
    return workspace.publish("answer_history", history)


def request_latency(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Compute the latency from each request to the first result for its key sent at or after the request.

    To avoid joining requests to results, each key's messages are scanned in reverse chronological order and the
    last result seen is carried forward to each request.
    """
    workspace = Workspace(spark, data_dir, settings)
    events = message_events(
        workspace.read_spread("request_messages"),
        workspace.read_spread("result_messages"),
    )
    descending_order = [
        F.desc("sent_at"),
        (F.col("kind") == "result").desc(),
        F.desc("message_id"),
    ]
    result = F.expr("if(kind = 'result', struct(message_id, sent_at), NULL)")
    latency_us = (
        seconds_between(F.col("sent_at"), F.col("answer.sent_at")) * 1_000_000
    ).cast("long")
    return (
        with_running_values(
            materialize(events.filter("kind <> 'rejected'")),
            [KEY],
            descending_order,
            previous={"answer": result},
        )
        .filter("kind = 'request'")
        .select(
            "message_id",
            KEY,
            F.col("sent_at").alias("requested_at"),
            F.col("answer.message_id").alias("result_message_id"),
            latency_us.alias("latency_us"),
        )
    )


def daily_call_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Report daily counts of requests, repeated requests and requests over the rate limit.

    A request's load is the number of requests in the trailing `sleep_interval` window, and the limit is
    `fetch_size`. The load is computed as a running total (+1 when a request is sent, -1 one interval later), so
    the cost per request does not grow during traffic spikes.
    """
    workspace = Workspace(spark, data_dir, settings)
    requests = materialize(
        get_valid_requests(workspace.read_spread("request_messages")).select(
            KEY, "sent_at"
        )
    )
    expires_at_sql = f"sent_at + make_dt_interval(0, 0, 0, {settings.sleep_interval})"
    load_deltas = (
        requests.selectExpr(
            f"stack(2, sent_at, 1, {expires_at_sql}, -1) AS (instant, step)"
        )
        .groupBy("instant")
        .agg(F.sum("step").alias("step"), F.expr("count_if(step > 0) AS sent"))
    )
    over_limit_sql = f"load > {settings.fetch_size}" if settings.fetch_size else "false"
    daily_load = (
        with_running_values(
            load_deltas, [], ["instant"], totals={"load": F.col("step")}
        )
        .filter("sent > 0")
        .groupBy(F.expr("date(instant) AS call_date"))
        .agg(
            F.max("load").alias("peak_load"),
            F.expr(f"sum(if({over_limit_sql}, sent, 0)) AS over_limit"),
        )
    )
    return (
        requests.groupBy(F.expr("date(sent_at) AS call_date"))
        .agg(
            F.count("*").alias("requests"), F.count_distinct(KEY).alias("distinct_keys")
        )
        .withColumn("repeats", F.expr("requests - distinct_keys"))
        .join(daily_load, "call_date")
    )


def resend_bursts(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Sessionize each key's requests into bursts with gaps of at most one minute and count the wasted calls.

    Requests in the same minute always belong to the same burst, so they are pre-aggregated by minute. This limits
    the window input to one row per key and minute, regardless of request volume.
    """
    requests = get_valid_requests(
        Workspace(spark, data_dir, settings).read_spread("request_messages")
    )
    minute_buckets = requests.groupBy(
        KEY, time_bucket(F.col("sent_at"), BURST_GAP_S).alias("minute")
    ).agg(
        F.min("sent_at").alias("first_at"),
        F.max("sent_at").alias("last_at"),
        F.count("*").alias("requests"),
    )
    key_window = Window.partitionBy(KEY).orderBy("minute")
    gap_s = seconds_between(F.lag("last_at").over(key_window), F.col("first_at"))
    return (
        minute_buckets.withColumn("after_gap", gap_s > BURST_GAP_S)
        .withColumn("burst", F.count_if("after_gap").over(key_window))
        .groupBy(KEY, "burst")
        .agg(
            F.min("first_at").alias("burst_start"),
            F.max("last_at").alias("burst_end"),
            F.sum("requests").alias("requests"),
        )
        .filter("requests > 1")
        .selectExpr(
            KEY, "burst_start", "burst_end", "requests", "requests - 1 AS wasted_calls"
        )
    )


def worker_lag(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Report consumer lag per request partition: the number of unread messages and the age of the oldest one.

    Workers commit their offsets after each batch. If a partition has no offset, all its messages count as unread.
    """
    workspace = Workspace(spark, data_dir, settings)
    offsets = workspace.worker_offsets.read()
    is_unread = F.expr("next_message_id IS NULL OR message_id >= next_message_id")
    return (
        workspace.read("request_messages")
        .join(broadcast_if_small(offsets, offsets.count()), "partition_id", "left")
        .unionByName(offsets, allowMissingColumns=True)
        .groupBy("partition_id", "committed_at")
        .agg(
            F.count("message_id").alias("messages"),
            F.count(F.when(is_unread, F.col("message_id"))).alias("unread"),
            F.min(F.when(is_unread, F.col("sent_at"))).alias("oldest_unread_at"),
        )
        .withColumn(
            "lag_s",
            F.floor(
                seconds_between(
                    F.col("oldest_unread_at"), timestamp_literal(settings.now())
                )
            ).cast("long"),
        )
    )
