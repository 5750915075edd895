"""Message-driven enrichment pipeline: selector -> request topic -> worker -> result topic -> writer."""

from dataclasses import replace
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from placewright.functions.status import is_pending
from placewright.operators.messages import (
    replace_provider_prefix,
    request_payload,
    get_valid_requests,
    get_valid_results,
)
from placewright.progress import log_progress
from placewright.schemas import RESPONSE_COLUMNS, IN_PROCESS, KEY
from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.provider import ClientFactory
from placewright.sources.workspace import Workspace
from placewright.streaming.intake import run_intake
from placewright.streaming.resends import run_resend_filter
from placewright.streaming.runner import run_stage, started
from placewright.streaming.selector import release_cycles
from placewright.streaming.worker import worker_stage
from placewright.streaming.writer import writer_stage

# Twelve months of 30 days.
DAYS_PER_YEAR = 360
# Recorded responses need no rate limiting.
UNTHROTTLED_SETTINGS = replace(DETERMINISTIC_SETTINGS, fetch_size=0, sleep_interval=0)

_MIN_POLL_INTERVAL_S = 0.05
_WIRE_TYPES = {
    "partial_match": "boolean",
    "result_count": "int",
    "latitude": "double",
    "longitude": "double",
}


def release_and_claim(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Run the selector: send requests for the oldest pending addresses, up to the rate limit, and claim them.

    Returns the rows released across all cycles.
    """
    cycles = release_cycles(Workspace(spark, data_dir, settings))
    while settings.follow:
        next(cycles)
    released = reduce(
        DataFrame.union, [release.rows for release in islice(cycles, settings.cycles)]
    )
    return released.selectExpr(
        KEY,
        "location",
        f"'{IN_PROCESS}' AS enrichment_status",
        "last_update_dttm",
        "payload",
    )


def queue_yearly_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Queue every address never enriched or last enriched over a year ago, without rate limiting or claiming rows."""
    workspace = Workspace(spark, data_dir, settings)
    needs_refresh = is_pending(
        replace(settings, stale_after_days=DAYS_PER_YEAR).stale_before(),
        settings.strict,
    )
    requests = (
        workspace.locations()
        .filter(needs_refresh)
        .select(KEY, "location", request_payload().alias("payload"))
    )
    log_progress(
        "queue_yearly_refresh",
        queued=workspace.sink("request_messages").send(requests, settings.now()),
    )
    return requests


def geocode_request_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Run the worker: produce a result message for each request message. Returns the decoded results."""
    workspace = Workspace(spark, data_dir, settings)
    run_stage(workspace, worker_stage(workspace, workspace.geocoder()))
    return read_sent_results(workspace, RESPONSE_COLUMNS)


def geocode_live_service(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DETERMINISTIC_SETTINGS,
    make_client: ClientFactory | None = None,
) -> DataFrame:
    """Run the worker against the geocoding web service, with `workers` clients sharing one rate limit.

    Each batch makes one call per distinct address. Busy responses and network errors are retried with backoff.
    A call that still fails produces an empty response, and its error is written to the failed_calls log.
    """
    workspace = Workspace(spark, data_dir, settings)
    run_stage(workspace, worker_stage(workspace, workspace.provider(make_client)))
    output_fields = [
        "result_count",
        "partial_match",
        "formatted_address",
        "place_id",
        "latitude",
        "longitude",
    ]
    return read_sent_results(workspace, output_fields)


def read_sent_results(workspace: Workspace, fields: list[str]) -> DataFrame:
    """Read message_id, location_hash and the given fields from the valid messages on the result topic."""
    messages = replace_provider_prefix(
        workspace.sink("result_messages").read(), workspace.settings.provider_prefix, ""
    )
    results = get_valid_results(messages, **dict.fromkeys(fields, "string"))
    cast_exprs = [
        f"try_cast(message.{name} AS {_WIRE_TYPES.get(name, 'string')}) AS {name}"
        for name in fields
    ]
    return results.selectExpr("message_id", KEY, *cast_exprs)


def apply_result_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Run the writer: update each location from its latest result message. Returns the updated table."""
    workspace = Workspace(spark, data_dir, settings)
    run_stage(workspace, writer_stage(workspace))
    return workspace.location_store.read()


def enrich_service(
    spark: SparkSession, data_dir: str, settings: Settings = UNTHROTTLED_SETTINGS
) -> DataFrame:
    """Run the selector, worker and writer together, connected by both topics, until no rows are pending.

    Each stage checkpoints its progress in the work directory, so a stopped service resumes where it left off.
    Returns every row of the table and whether a request was `queued` for it.
    """
    workspace = Workspace(spark, data_dir, settings).connected()
    store = workspace.location_store
    log_progress("enrich_service", **_run_service(workspace))
    queued_keys = (
        get_valid_requests(workspace.read("request_messages"))
        .selectExpr(KEY, "true AS requested")
        .distinct()
    )
    return (
        store.read()
        .join(queued_keys, KEY, "left")
        .selectExpr(
            KEY,
            "requested IS NOT NULL AS queued",
            "enrichment_status",
            "last_update_dttm",
            "result_count",
            "partial_match",
            "formatted_address",
            "place_id",
        )
    )


def _run_service(workspace: Workspace) -> dict[str, int]:
    """Start the worker and writer once, and wait for them to catch up after each selector cycle."""
    settings = workspace.settings
    store = workspace.location_store
    trigger_interval = (
        f"{max(_MIN_POLL_INTERVAL_S, settings.sleep_interval / 20)} seconds"
    )
    with (
        started(
            workspace,
            worker_stage(workspace, workspace.geocoder()),
            processingTime=trigger_interval,
        ) as worker,
        started(
            workspace, writer_stage(workspace), processingTime=trigger_interval
        ) as writer,
    ):

        def drain_and_count_updates() -> int:
            worker.catch_up()
            writer.catch_up()
            return writer.totals["updated"]

        queued_count, updated_count = 0, drain_and_count_updates()
        for release in release_cycles(workspace):
            queued_count, prev_updated_count, updated_count = (
                queued_count + release.count,
                updated_count,
                drain_and_count_updates(),
            )
            stalled = release.count and updated_count == prev_updated_count
            if (release.is_full or settings.follow) and not stalled:
                continue
            if store.oldest_pending(settings.stale_before(), settings.strict).isEmpty():
                if not settings.follow:
                    break
            elif stalled:
                raise RuntimeError(
                    "requests were sent, but no answer reached the table"
                )
    return {
        "queued": queued_count,
        "returned": worker.totals["returned"],
        "updated": updated_count,
    }


def enrich_new_addresses_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Enrich addresses as they are scraped, geocoding each uncached address once.

    Returns the table rows that are not part of the seed data in the data directory.
    """
    workspace = Workspace(spark, data_dir, settings)
    run_intake(workspace, workspace.geocoder())
    new_rows = workspace.location_table.open().rows_beyond_seed()
    return new_rows.selectExpr(
        KEY,
        "location",
        "enrichment_status",
        "result_count",
        "partial_match",
        "formatted_address",
        "place_id",
        "load_dttm",
        "last_update_dttm",
    )


def suppress_resends_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Deduplicate requests by key and clock hour, so that selector resends trigger no extra provider calls.

    Workers then consume the forwarded_requests topic. Returns the forwarded requests.
    """
    return run_resend_filter(Workspace(spark, data_dir, settings))
