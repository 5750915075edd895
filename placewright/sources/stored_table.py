"""A keyed, merge-on-read Parquet table with atomic commits.

Parquet has no in-place updates, so each commit is a numbered folder containing either a full snapshot or a change
set of only the changed rows. This keeps the write cost of a micro-batch proportional to its size. Readers merge
the latest snapshot with subsequent change sets. Committed folders are never modified or deleted.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placewright.operators.skew import broadcast_if_small
from placewright.sources.buckets import read_bucketed, write_bucketed
from placewright.sources.folders import Draft, Folder, empty_dataframe

_MANIFEST_FILE = "_manifest.json"
_VERSION_PREFIX = "version="
_MAX_CHANGE_SETS = 16
_MAX_ATTEMPTS = 10


class ConcurrentUpdate(RuntimeError):
    """Write conflict: another job changed the same rows first. Nothing was committed; reread the table and retry."""


@dataclass(frozen=True)
class Manifest:
    """Version metadata: the base snapshot (`copy`, 0 for the seed) and subsequent `changes` with their row counts."""

    copy: int = 0
    changes: dict[int, int] = field(default_factory=dict)
    buckets: int = 0
    comment: str = ""

    @classmethod
    def from_json(cls, text: str) -> "Manifest":
        parsed = json.loads(text)
        return cls(
            **parsed
            | {
                "changes": {
                    int(version): row_count
                    for version, row_count in parsed["changes"].items()
                }
            }
        )


@dataclass
class StoredTable:
    """A versioned table in `folder`. The read-only Parquet data at `seed` is its base until a snapshot is written.

    If `buckets` is set, the next snapshot is bucketed by key. Later snapshots keep that layout.
    """

    folder: Folder
    schema: StructType
    key: str | None = None
    seed: Folder | None = None
    comment: str = ""
    buckets: int = 0
    _last_seen: int = field(default=0, init=False, compare=False)

    def version_folder(self, version: int) -> Folder:
        """Return the commit folder for the given version."""
        return self.folder / _version_name(version)

    def open(self) -> "TableVersion":
        """Return the latest version as an immutable view, isolated from later commits."""
        # Version numbers are contiguous, so the folder is listed only to find a starting point.
        version = (
            self._last_seen
            if self.version_folder(self._last_seen).exists()
            else self.folder.last_number(_VERSION_PREFIX)
        )
        while self.version_folder(version + 1).exists():
            version += 1
        self._last_seen = version
        return self.version(version)

    def version(self, version: int) -> "TableVersion":
        """Return the table as of the given version (0 is before the first commit)."""
        if not version:
            return TableVersion(self, 0, Manifest(comment=self.comment))
        return TableVersion(
            self,
            version,
            Manifest.from_json(self.version_folder(version).read_text(_MANIFEST_FILE)),
        )

    def read(self) -> DataFrame:
        """Return the rows of the latest version."""
        return self.open().rows

    def update(self, compute_updates: Callable[[DataFrame], DataFrame]) -> int:
        """Apply `compute_updates` to the current rows and upsert the result, retrying on write conflicts."""
        for _ in range(_MAX_ATTEMPTS):
            version = self.open()
            try:
                return version.upsert(compute_updates(version.rows))
            except ConcurrentUpdate:
                continue
        raise ConcurrentUpdate(
            f"{self.folder.path} changed under {_MAX_ATTEMPTS} attempts in a row"
        )


@dataclass(frozen=True)
class TableVersion:
    """The table as of one commit, used as the base for the next commit."""

    table: StoredTable
    number: int
    manifest: Manifest

    @cached_property
    def rows(self) -> DataFrame:
        """The base snapshot merged with the latest change for each key."""
        base_df = self._full_copy()
        key = self.table.key
        manifest = self.manifest
        if not (versions := list(manifest.changes)):
            return base_df
        changed_keys_df = broadcast_if_small(
            self._change_sets(versions).select(key), sum(manifest.changes.values())
        )
        return self._newest_rows(versions).unionByName(
            base_df.join(changed_keys_df, key, "left_anti")
        )

    def changes_since(self, start_version: "TableVersion") -> DataFrame:
        """Return the current state of rows written after `start_version`, which must share this base snapshot.

        The result may also include rows written earlier.
        """
        versions = [
            version
            for version in self.manifest.changes
            if version > start_version.number
        ]
        return (
            self._newest_rows(versions)
            if versions
            else empty_dataframe(self.table.folder.spark, self.table.schema)
        )

    def rows_beyond_seed(self) -> DataFrame:
        """Return the rows whose key is not in the seed data."""
        table, manifest = self.table, self.manifest
        written_df = (
            self._newest_rows(list(manifest.changes))
            if manifest.changes and not manifest.copy
            else self.rows
        )
        return written_df.join(
            table.version(0).rows.select(table.key), table.key, "left_anti"
        )

    def replace(self, rows: DataFrame, partition_by: str | None = None) -> int:
        """Overwrite the table with `rows` and return the row count.

        `partition_by` names an extra column used only to partition the output folders.
        """
        partition_columns = [partition_by] if partition_by else []
        with self.table.folder.draft() as draft:
            count = self._write_copy(
                draft, self._as_stored(rows, *partition_columns), *partition_columns
            )
            if not self._commit(
                draft, copy=self.number + 1, changes={}, buckets=self._next_buckets
            ):
                raise ConcurrentUpdate(
                    f"{self.table.folder.path} changed while it was being rewritten"
                )
        return count

    def compact(self) -> int:
        """Rewrite the table as a single snapshot, bucketed or sorted by key, and return the row count.

        Change sets committed concurrently by other jobs still apply on top of the new snapshot.
        """
        key = self.table.key
        snapshot_df = (
            self.rows
            if self._next_buckets
            else self.rows.repartitionByRange(key).sortWithinPartitions(key)
        )
        with self.table.folder.draft() as draft:
            count = self._write_copy(draft, snapshot_df)
            head, concurrent_changes = self, {}
            while not head._commit(
                draft,
                copy=head.number + 1,
                changes=concurrent_changes,
                buckets=self._next_buckets,
            ):
                head = self._newest_on_same_copy()
                concurrent_changes = {
                    version: row_count
                    for version, row_count in head.manifest.changes.items()
                    if version > self.number
                }
        return count

    def upsert(self, rows: DataFrame) -> int:
        """Upsert `rows`, which must have unique keys, and return the row count.

        Empty input creates no commit. Change sets committed since this version conflict only if they touch the
        same keys.
        """
        with self.table.folder.draft() as draft:
            count = draft.write(self._as_stored(rows))
            if not count:
                return 0
            head = self
            while not head._commit(
                draft, changes=head.manifest.changes | {head.number + 1: count}
            ):
                head = head._skip_unrelated_commits(rows)
        if len(head.manifest.changes) >= _MAX_CHANGE_SETS:
            self.table.version(head.number + 1)._fold_change_sets()
        return count

    def retire_overwritten_changes(self) -> None:
        """Drop the previous change set from the manifest if the latest has exactly one row for each of its keys.

        This speeds up reads without changing the table contents, and only a manifest is written. If another job
        commits first, the change set is retained.
        """
        changes = dict(self.manifest.changes)
        if len(changes) < 2:
            return
        previous_version, latest_version = sorted(changes)[-2:]
        if changes[previous_version] > changes[latest_version]:
            return
        newer_row_count = F.count_if(F.col("version") == latest_version).alias(
            "newer_rows"
        )
        key_counts_df = (
            self._change_sets([previous_version, latest_version])
            .groupBy(self.table.key)
            .agg(newer_row_count)
        )
        if key_counts_df.filter("newer_rows <> 1").isEmpty():
            del changes[previous_version]
            with self.table.folder.draft() as draft:
                self._commit(draft, changes=changes)

    @property
    def _next_buckets(self) -> int:
        return self.table.buckets or self.manifest.buckets

    def _full_copy(self) -> DataFrame:
        table = self.table
        manifest = self.manifest
        spark = self.table.folder.spark
        folder = table.version_folder(manifest.copy) if manifest.copy else table.seed
        if manifest.buckets:
            return read_bucketed(folder, table.schema, table.key, manifest.buckets)
        reader = spark.read.schema(table.schema).option(
            "recursiveFileLookup", bool(manifest.copy)
        )
        return (
            reader.parquet(folder.path)
            if folder
            else empty_dataframe(spark, table.schema)
        )

    def _write_copy(self, draft: Draft, rows: DataFrame, *partition_by: str) -> int:
        if self._next_buckets:
            return write_bucketed(
                rows, draft, self.table.key, self._next_buckets, **self._key_index()
            )
        return draft.write(rows, partitionBy=partition_by, **self._key_index())

    def _as_stored(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        """Cast and reorder columns to match the table schema, filling missing columns with null."""
        input_columns = set(rows.columns)
        cast_exprs = [
            f"cast({column.name if column.name in input_columns else 'NULL'} AS {column.dataType.simpleString()}) {column.name}"
            for column in self.table.schema
        ]
        return rows.selectExpr(*cast_exprs, *extra_columns)

    def _key_index(self) -> dict[str, str]:
        """Return write options for a bloom filter on the key, which lets point lookups skip most row groups."""
        if not (key := self.table.key):
            return {}
        return {
            f"parquet.bloom.filter.enabled#{key}": "true",
            "parquet.bloom.filter.adaptive.enabled": "true",
        }

    def _change_sets(self, versions: list[int]) -> DataFrame:
        table = self.table
        reader = table.folder.spark.read.schema(table.schema).option(
            "basePath", table.folder.path
        )
        return reader.parquet(
            *[table.version_folder(version).path for version in versions]
        )

    def _newest_rows(self, versions: list[int]) -> DataFrame:
        """Return the latest row per key across the given change sets. Keys must be unique within each set."""
        changes_df = self._change_sets(versions)
        if self.manifest.buckets:
            # Co-partition with the base snapshot so that their union needs no shuffle either.
            changes_df = changes_df.repartition(self.manifest.buckets, self.table.key)
        if len(versions) == 1:
            return changes_df.drop("version")
        recency_rank = F.row_number().over(
            Window.partitionBy(self.table.key).orderBy(F.desc("version"))
        )
        return (
            changes_df.withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_age", "version")
        )

    def _commit(self, draft: Draft, **manifest_changes: Any) -> bool:
        draft.write_text(
            _MANIFEST_FILE,
            json.dumps(asdict(replace(self.manifest, **manifest_changes))),
        )
        return draft.publish(_version_name(self.number + 1))

    def _newest_on_same_copy(self) -> "TableVersion":
        head = self.table.open()
        if head.manifest.copy != self.manifest.copy:
            raise ConcurrentUpdate(
                f"{self.table.folder.path} was rewritten by another job"
            )
        return head

    def _skip_unrelated_commits(self, updates_df: DataFrame) -> "TableVersion":
        """Return the latest version, or raise `ConcurrentUpdate` if a newer commit touched a key in `updates_df`."""
        table = self.table
        head = self._newest_on_same_copy()
        concurrent_df = self._change_sets(list(range(self.number + 1, head.number + 1)))
        if (
            not updates_df.select(table.key)
            .join(concurrent_df, table.key, "left_semi")
            .isEmpty()
        ):
            raise ConcurrentUpdate(
                f"another job changed the same rows of {table.folder.path}"
            )
        return head

    def _fold_change_sets(self) -> None:
        """Merge recent change sets into one to keep reads cheap. If another job commits first, leave the merge to it.

        An old change set larger than all later ones combined is left as is, which limits write amplification.
        """
        to_merge = dict(self.manifest.changes)
        retained = {}
        while len(retained) < _MAX_CHANGE_SETS // 2 and 2 * to_merge[
            oldest := min(to_merge)
        ] > sum(to_merge.values()):
            retained[oldest] = to_merge.pop(oldest)
        with self.table.folder.draft() as draft:
            count = draft.write(self._newest_rows(list(to_merge)))
            self._commit(draft, changes=retained | {self.number + 1: count})


def _version_name(version: int) -> str:
    return f"{_VERSION_PREFIX}{version:010d}"
