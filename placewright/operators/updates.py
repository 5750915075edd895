"""Location lifecycle transformations: insert, claim, enrich and apply results. Extra columns pass through."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewright.functions.status import is_claimed, is_pending
from placewright.functions.text import address_key
from placewright.functions.times import timestamp_literal
from placewright.operators.flatten import with_answer_columns
from placewright.operators.lookup import Geocoder, look_up
from placewright.operators.messages import with_typed_answer
from placewright.schemas import RESPONSE_COLUMNS, COMPLETE, IN_PROCESS, KEY


def queue_order() -> list[Column]:
    """Return the sort order for releasing the backlog: earliest load time first, with ties broken by key."""
    return [F.asc_nulls_last("load_dttm"), F.asc(KEY)]


def claim(
    locations: DataFrame, released: DataFrame, stale_before: datetime
) -> DataFrame:
    """Return the released rows that are still pending and unclaimed, with their status set to IN_PROCESS.

    A row whose response is already stored is no longer pending, so a late claim cannot overwrite its COMPLETE status.
    """
    claimable = locations.filter(is_pending(stale_before) & ~is_claimed())
    return claimable.join(released.select(KEY), KEY, "left_semi").withColumn(
        "enrichment_status", F.lit(IN_PROCESS)
    )


def mark_completed(df: DataFrame, now: datetime) -> DataFrame:
    """Set the status to COMPLETE and the last update timestamp to `now`."""
    return df.withColumns(
        {
            "enrichment_status": F.lit(COMPLETE),
            "last_update_dttm": timestamp_literal(now),
        }
    )


def enrich(
    locations: DataFrame,
    geocoder: Geocoder,
    now: datetime,
    row_count: int | None = None,
) -> DataFrame:
    """Geocode every row and overwrite its response columns, even with nulls. Adds `failed` and `error_code`."""
    return mark_completed(
        with_answer_columns(
            look_up(locations.drop(*RESPONSE_COLUMNS), geocoder, count=row_count)
        ),
        now,
    )


def apply_results(
    locations: DataFrame, latest_results: DataFrame, topic: str, now: datetime
) -> DataFrame:
    """Apply result messages and return only the updated locations. `latest_results` must have one message per key.

    Unmatched keys are not inserted. Rows already updated by the same or a later message from `topic` are skipped,
    which makes the operation idempotent and independent of batch order.
    """
    matched = locations.drop(*RESPONSE_COLUMNS).join(
        latest_results.select(KEY, "message_id", "payload"), KEY
    )
    return apply_matched_result(matched.filter(~is_already_applied(topic)), topic, now)


def is_already_applied(topic: str) -> Column:
    """Check whether the joined message, or a later one from the same topic, has already been applied to the row."""
    return F.col("applied_topic").eqNullSafe(topic) & F.expr(
        "message_id <= applied_message_id"
    )


def apply_matched_result(matched: DataFrame, topic: str, now: datetime) -> DataFrame:
    """Update each location from its joined result message (`message_id`, `payload`) and mark it COMPLETE."""
    tracking_columns = {
        "applied_topic": F.lit(topic),
        "applied_message_id": F.col("message_id"),
    }
    return with_typed_answer(
        mark_completed(matched, now).withColumns(tracking_columns).drop("message_id")
    )


def distinct_addresses(scraped: DataFrame, grouped: bool = False) -> DataFrame:
    """Return the distinct, non-blank addresses of scraped records as `location_hash` and `location`.

    Set `grouped` if the input already has one row per address, to skip the deduplication shuffle.
    """
    non_blank = scraped.filter("trim(address) <> ''").select("address")
    addresses = non_blank if grouped else non_blank.distinct()
    return addresses.select(
        address_key("address").alias(KEY), F.col("address").alias("location")
    )


def new_locations(
    addresses: DataFrame, locations: DataFrame, now: datetime
) -> DataFrame:
    """Build enrichment-enabled rows for the deduplicated `addresses` whose keys are not yet in `locations`."""
    return addresses.join(locations.select(KEY), KEY, "left_anti").withColumns(
        {
            "enrichment_enabled": F.lit(True),
            "enrichment_status": F.lit(None).cast("string"),
            "load_dttm": timestamp_literal(now),
        }
    )
