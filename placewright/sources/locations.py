"""Location table access for the selector and writer, backed by Parquet files or a database."""

from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewright.functions.status import is_claimed, is_pending
from placewright.operators.messages import latest_result_per_key
from placewright.operators.ordered import materialize_queue, top_n_rows
from placewright.operators.skew import broadcast_if_small, narrow_to
from placewright.operators.updates import (
    is_already_applied,
    apply_results,
    claim,
    queue_order,
    apply_matched_result,
)
from placewright.schemas import KEY, LOCATION_COLUMNS
from placewright.scratch import materialize_with_count, write_scratch_table
from placewright.session import get_size_limit
from placewright.sources.database import LocationDatabase
from placewright.sources.stored_table import ConcurrentUpdate, StoredTable

_QUEUE_COLUMNS = [KEY, "location", "load_dttm", "last_update_dttm"]
_QUEUED_BATCHES = 1000
_LOOKBACK_WINDOW = timedelta(hours=1)


class LocationStore(Protocol):
    """Location table interface used by the service stages."""

    def read(self) -> DataFrame:
        """Return all rows with the 45 location columns."""

    def oldest_pending(
        self, stale_before: datetime, strict: bool, limit: int = 0
    ) -> DataFrame:
        """Return the key, location and timestamps of the first `limit` pending rows in queue order (0 for all)."""

    def queued_batches(
        self, stale_before: Callable[[], datetime], strict: bool, batch_size: int
    ) -> Iterator[DataFrame]:
        """Yield batches of exactly `batch_size` oldest pending rows until another table scan is needed."""

    def watched_batches(
        self, stale_before: Callable[[], datetime], strict: bool, limit: int
    ) -> Iterator[DataFrame]:
        """Poll a small backlog, yielding its `oldest_pending` rows until another table scan is needed."""

    def claim(self, released_df: DataFrame, count: int, stale_before: datetime) -> int:
        """Mark the `count` released rows IN_PROCESS unless their result has been applied. Return the number written."""

    def clear_claims(self) -> tuple[DataFrame, int]:
        """Reset every IN_PROCESS status to null and return the affected keys and their count."""

    def apply(
        self, results_df: DataFrame, count: int, topic: str, now: datetime
    ) -> int:
        """Apply the latest result per key from `count` decoded results and return the number of rows updated.

        Rows already updated by the same or a later message from `topic` are skipped.
        """


@dataclass(frozen=True)
class ParquetLocations:
    """Location store backed by a `StoredTable`. Each batch of claims or results is a single commit."""

    table: StoredTable

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(*LOCATION_COLUMNS)

    def oldest_pending(
        self, stale_before: datetime, strict: bool, limit: int = 0
    ) -> DataFrame:
        return _select_oldest(
            self.table.read()
            .filter(is_pending(stale_before, strict))
            .select(*_QUEUE_COLUMNS),
            limit,
        )

    def queued_batches(
        self, stale_before: Callable[[], datetime], strict: bool, batch_size: int
    ) -> Iterator[DataFrame]:
        """Rank the head of the backlog once, then look up only the next keys and those of the previous batch.

        Rows that become pending in the meantime wait until the queue is rebuilt. A large table is bucketed first,
        so a lookup opens at most one file per key.
        """
        version = self.table.open()
        if not version.manifest.buckets and version.rows.count() > get_size_limit(
            self.table.folder.spark, "rowsPerBucket"
        ):
            _compact_into_buckets(self.table)
        oldest_df = self.oldest_pending(
            stale_before(), strict, batch_size * _QUEUED_BATCHES
        )
        queue_df = materialize_queue(
            oldest_df.select(KEY, "load_dttm"), queue_order()
        ).select(KEY, "position")
        batch_df, last_position = queue_df.limit(0), 0
        while True:
            lookahead_df = queue_df.filter(
                F.col("position").between(
                    last_position + 1, last_position + 2 * batch_size
                )
            )
            keys_df = lookahead_df.union(batch_df.select(KEY, "position"))
            pending_df = narrow_to(
                self.table.read(), keys_df, KEY, 3 * batch_size
            ).filter(is_pending(stale_before(), strict))
            ranked_df = pending_df.select(*_QUEUE_COLUMNS).join(
                broadcast_if_small(keys_df, 3 * batch_size), KEY
            )
            batch_df, count = materialize_with_count(
                top_n_rows(ranked_df, ["position"], batch_size)
            )
            if count < batch_size:
                return
            last_position = max(
                last_position, batch_df.agg(F.max("position")).first()[0]
            )
            yield batch_df.drop("position")

    def watched_batches(
        self, stale_before: Callable[[], datetime], strict: bool, limit: int
    ) -> Iterator[DataFrame]:
        """Materialize the rows due within an hour, then read only those rows and later changes during that hour."""
        start_version = self.table.open()
        max_cutoff = stale_before() + _LOOKBACK_WINDOW
        columns = [*_QUEUE_COLUMNS, "enrichment_enabled", "enrichment_status"]
        due_soon_df, _ = write_scratch_table(
            start_version.rows.filter(is_pending(max_cutoff, strict)).select(*columns)
        )
        while (cutoff := stale_before()) <= max_cutoff:
            version = self.table.open()
            if version.manifest.copy != start_version.manifest.copy:
                return
            changed_df = version.changes_since(start_version).select(*columns)
            candidates_df = due_soon_df.join(changed_df, KEY, "left_anti").unionByName(
                changed_df
            )
            yield _select_oldest(
                candidates_df.filter(is_pending(cutoff, strict)).select(
                    *_QUEUE_COLUMNS
                ),
                limit,
            )

    def claim(self, released_df: DataFrame, count: int, stale_before: datetime) -> int:
        return self.table.update(
            lambda df: claim(
                narrow_to(df, released_df, KEY, count), released_df, stale_before
            )
        )

    def clear_claims(self) -> tuple[DataFrame, int]:
        version = self.table.open()
        claimed_df = version.rows.filter(is_claimed())
        return claimed_df.select(KEY), version.upsert(
            claimed_df.withColumn("enrichment_status", F.lit(None))
        )

    def apply(
        self, results_df: DataFrame, count: int, topic: str, now: datetime
    ) -> int:
        latest_df = latest_result_per_key(results_df)
        updated_count = self.table.update(
            lambda df: apply_results(
                narrow_to(df, results_df, KEY, count), latest_df, topic, now
            )
        )
        if updated_count:
            # Results usually supersede all preceding claims, so reads and compaction can skip that change set.
            self.table.open().retire_overwritten_changes()
        compact_if_needed(self.table)
        return updated_count


@dataclass(frozen=True)
class DatabaseLocations:
    """Database-backed location store. `applied` tracks each row's last message, as the database has no such column."""

    database: LocationDatabase
    applied: StoredTable

    def read(self) -> DataFrame:
        return self.database.read()

    def oldest_pending(
        self, stale_before: datetime, strict: bool, limit: int = 0
    ) -> DataFrame:
        if 0 < limit <= get_size_limit(self.database.spark, "topRows"):
            return self.database.read_oldest_pending(
                _QUEUE_COLUMNS, stale_before, strict, limit
            )
        return _select_oldest(
            self.database.read_pending(_QUEUE_COLUMNS, stale_before, strict), limit
        )

    def queued_batches(
        self, stale_before: Callable[[], datetime], strict: bool, batch_size: int
    ) -> Iterator[DataFrame]:
        """Return an empty iterator, since the database indexes already serve as the queue."""
        return iter(())

    def watched_batches(
        self, stale_before: Callable[[], datetime], strict: bool, limit: int
    ) -> Iterator[DataFrame]:
        """Return an empty iterator, since the database finds the few pending rows by index."""
        return iter(())

    def claim(self, released_df: DataFrame, count: int, stale_before: datetime) -> int:
        return self.database.claim(released_df, count, stale_before)

    def clear_claims(self) -> tuple[DataFrame, int]:
        keys_df, count = materialize_with_count(
            self.read().filter(is_claimed()).select(KEY)
        )
        self.database.clear_claims(keys_df, count)
        return keys_df, count

    def apply(
        self, results_df: DataFrame, count: int, topic: str, now: datetime
    ) -> int:
        version = self.applied.open()
        latest_df = latest_result_per_key(results_df).join(
            narrow_to(version.rows, results_df, KEY, count), KEY, "left"
        )
        updates_df, key_count = materialize_with_count(
            apply_matched_result(
                latest_df.filter(~is_already_applied(topic)), topic, now
            )
        )
        updated_count = self.database.apply(updates_df, key_count, now)
        version.upsert(updates_df)
        compact_if_needed(self.applied)
        return updated_count


def compact_if_needed(table: StoredTable) -> None:
    """Compact change sets into a bucketed snapshot once they make reads expensive. Table contents are unchanged.

    An unbucketed table is compacted when its changed keys exceed the broadcast limit, as every read would then
    shuffle the table. Bucketed reads avoid that shuffle, so the limit is multiplied by the bucket count.
    """
    manifest = table.open().manifest
    if sum(manifest.changes.values()) > get_size_limit(
        table.folder.spark, "broadcastKeys"
    ) * max(1, manifest.buckets):
        _compact_into_buckets(table)


def _compact_into_buckets(table: StoredTable) -> None:
    spark, version = table.folder.spark, table.open()
    if not (num_buckets := table.buckets or version.manifest.buckets):
        num_buckets = max(
            spark.sparkContext.defaultParallelism,
            version.rows.count() // get_size_limit(spark, "rowsPerBucket"),
        )
    # If another job rewrites the table first, it has already compacted the changes.
    with suppress(ConcurrentUpdate):
        replace(table, buckets=num_buckets).open().compact()


def _select_oldest(pending_df: DataFrame, limit: int) -> DataFrame:
    return top_n_rows(pending_df, queue_order(), limit) if limit else pending_df
