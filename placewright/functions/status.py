"""Predicates for a location's enrichment status: new, claimed, complete or stale."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from placewright.functions.times import timestamp_literal
from placewright.schemas import IN_PROCESS


def null_to_false(condition: Column) -> Column:
    """Treat a null condition as false."""
    return condition.eqNullSafe(True)


def is_never_enriched() -> Column:
    """Match rows that have enrichment enabled but have not yet been claimed or received a response."""
    return F.expr(
        "enrichment_enabled = true AND (enrichment_status IS NULL OR enrichment_status = '')"
    )


def is_stale(stale_before: datetime) -> Column:
    """Match rows last updated before the cutoff. The column is compared directly to allow predicate pushdown."""
    return F.col("last_update_dttm") < timestamp_literal(stale_before)


def is_claimed() -> Column:
    """Match rows whose request has been sent and is still awaiting a response. Never null."""
    return F.col("enrichment_status").eqNullSafe(IN_PROCESS)


def is_enabled_and_unclaimed() -> Column:
    """Match enabled, unclaimed rows. Strict selection requires this in addition to the row being due."""
    return F.col("enrichment_enabled") & ~is_claimed()


def is_pending(stale_before: datetime, strict: bool = False) -> Column:
    """Match rows that need geocoding.

    A stale row is pending regardless of its enabled flag and status, so it is reselected every cycle until its
    response arrives. `strict` avoids these duplicate requests and respects the flag.
    """
    is_due = is_never_enriched() | is_stale(stale_before)
    return is_due & is_enabled_and_unclaimed() if strict else is_due
