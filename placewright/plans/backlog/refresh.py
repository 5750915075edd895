"""Cost forecasts and impact analysis for refreshing stale geocoder responses."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placewright.functions.geo import checked_distance_m
from placewright.functions.json_text import is_json
from placewright.functions.status import is_pending, is_stale
from placewright.operators.flatten import with_results
from placewright.operators.lookup import look_up
from placewright.schemas import KEY
from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.workspace import Workspace

FORECAST_DAYS = 30
MOVE_THRESHOLD_M = 100


def refresh_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Count the responses due for refresh on each of the next 30 days. Overdue ones count toward the first day.

    The unpartitioned window for the running total covers only those 30 rows.
    """
    today = settings.now().date()
    due_date = f"greatest(date_add(date(last_update_dttm), {settings.stale_after_days}), DATE '{today}')"
    due_locations = (
        Workspace(spark, data_dir, settings)
        .locations()
        .filter("last_update_dttm IS NOT NULL")
        .selectExpr(
            f"{due_date} AS due_date",
            "1 AS due",
            "int(enrichment_enabled IS NOT TRUE) AS disabled",
        )
        .filter(f"due_date < DATE '{today + timedelta(days=FORECAST_DAYS)}'")
    )
    date_spine = spark.range(0, FORECAST_DAYS, 1, 1).selectExpr(
        f"date_add(DATE '{today}', int(id))", "0", "0"
    )
    daily_counts = (
        due_locations.union(date_spine)
        .groupBy("due_date")
        .agg(F.sum("due").alias("due"), F.sum("disabled").alias("disabled"))
    )
    return daily_counts.withColumn(
        "due_so_far", F.sum("due").over(Window.orderBy("due_date"))
    )


def refresh_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Compare each stale row's stored geocode with the geocoder's current response, without updating the table."""
    workspace = Workspace(spark, data_dir, settings)
    stale = workspace.locations().filter(is_stale(settings.stale_before()))
    responses = look_up(
        stale.select(KEY, "location", "place_id", "latitude", "longitude"),
        workspace.geocoder(),
    )
    change_kind = f"""
        CASE WHEN failed THEN 'failed'
             WHEN old_place_id IS NULL AND new_place_id IS NULL THEN 'unresolved'
             WHEN new_place_id IS NULL THEN 'lost'
             WHEN old_place_id IS NULL THEN 'found'
             WHEN old_place_id <> new_place_id THEN 'replaced'
             WHEN moved_m > {MOVE_THRESHOLD_M} THEN 'moved'
             ELSE 'same' END"""
    return (
        with_results(responses, "response", "place_id", "geometry")
        .selectExpr(
            KEY,
            "latitude",
            "longitude",
            "results IS NULL AS failed",
            "place_id AS old_place_id",
            "first_result.place_id AS new_place_id",
            "try_cast(first_result.geometry.location.lat AS double) AS lat",
            "try_cast(first_result.geometry.location.lng AS double) AS lng",
        )
        .withColumn(
            "moved_m", checked_distance_m("latitude", "longitude", "lat", "lng")
        )
        .selectExpr(
            KEY,
            "old_place_id",
            "new_place_id",
            "moved_m",
            f"{change_kind} AS change_kind",
        )
    )


def failed_call_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Count pending rows whose lookup fails, and the stored geocodes that enrichment would null out, by failure reason.

    A failed call is stored like an empty response, so use this to decide whether to postpone a run until the
    geocoder recovers.
    """
    workspace = Workspace(spark, data_dir, settings)
    backlog = workspace.locations().filter(
        is_pending(settings.stale_before(), settings.strict)
    )
    responses = look_up(
        backlog.select(KEY, "location", "place_id"), workspace.geocoder()
    )
    failure_reason = (
        F.when(F.isnull("response"), F.coalesce("error_code", F.lit("no_reply")))
        .when(is_json("response"), "not_list")
        .otherwise("not_json")
    )
    return (
        with_results(responses, "response")
        .filter("results IS NULL")
        .groupBy(failure_reason.alias("failure"))
        .agg(
            F.count("*").alias("locations"),
            F.count_distinct("location").alias("addresses"),
            F.count("place_id").alias("geocodes_lost"),
        )
    )
