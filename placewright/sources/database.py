"""JDBC access to the location table in an operational database.

Executors read key ranges in parallel and write changes to a staging table in parallel. The database then merges
the staged rows into the location table in chunks, one transaction per chunk. PostgreSQL uses UPDATE ... FROM,
which all its versions support; other databases use the standard MERGE.
"""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewright.schemas import (
    RESPONSE_COLUMNS,
    COMPLETE,
    IN_PROCESS,
    KEY,
    LOCATION_SCHEMA,
    LOCATION_COLUMNS,
    PROVIDER_COLUMNS,
)

# The lengths that JDBC reports for an unbounded text column.
_UNLIMITED = (0, 2**31 - 1)


@dataclass(frozen=True)
class LocationDatabase:
    """A database table with the 45 location columns. `connections` caps parallelism to limit database load."""

    spark: SparkSession
    url: str
    table: str = "ref_location"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    provider_prefix: str = ""
    connections: int = 8
    rows_per_transaction: int = 50_000

    def read(
        self, columns: Sequence[str] = tuple(LOCATION_COLUMNS), where: str = "1 = 1"
    ) -> DataFrame:
        """Read the rows that match a SQL predicate, which is pushed down to the database."""
        return self._load(
            self.table,
            columns,
            [f"({key_range}) AND ({where})" for key_range in self._key_ranges()],
        )

    def read_pending(
        self, columns: Sequence[str], stale_before: datetime, strict: bool
    ) -> DataFrame:
        """Read the rows that need geocoding."""
        return self.read(columns, _pending_sql(stale_before, strict))

    def read_oldest_pending(
        self, columns: Sequence[str], stale_before: datetime, strict: bool, limit: int
    ) -> DataFrame:
        """Read the oldest `limit` pending rows. Sort and limit are pushed down to avoid transferring the backlog."""
        select_list = ", ".join(self._stored(name) for name in columns)
        pending_query = f"SELECT {select_list} FROM {self.table} WHERE {_pending_sql(stale_before, strict)}"
        return self._load(
            f"({pending_query} ORDER BY load_dttm NULLS LAST, {KEY} FETCH FIRST {limit} ROWS ONLY) q",
            columns,
        )

    def claim(
        self, selected_df: DataFrame, row_count: int, stale_before: datetime
    ) -> int:
        """Mark the `row_count` selected rows IN_PROCESS, unless a response has been applied in the meantime."""
        status_update = {"enrichment_status": f"'{IN_PROCESS}'"}
        return self._merge(
            selected_df.select(KEY),
            row_count,
            status_update,
            only_if=_pending_sql(stale_before, alias="t."),
        )

    def clear_claims(self, keys_df: DataFrame, row_count: int) -> int:
        """Reset the status to null for any of the `row_count` keys that are still IN_PROCESS."""
        return self._merge(
            keys_df,
            row_count,
            {"enrichment_status": "NULL"},
            only_if=f"t.enrichment_status = '{IN_PROCESS}'",
        )

    def apply(self, responses_df: DataFrame, row_count: int, now: datetime) -> int:
        """Update the 31 response columns and mark rows COMPLETE. `responses_df` must have `row_count` distinct keys."""
        status_update = {
            "enrichment_status": f"'{COMPLETE}'",
            "last_update_dttm": _timestamp_literal(now),
        }
        return self._merge(
            responses_df.selectExpr(KEY, *RESPONSE_COLUMNS), row_count, status_update
        )

    def update_sql(
        self, staging_table: str, chunk: int, values: Mapping[str, str], only_if: str
    ) -> str:
        """Build the statement that updates target table `t` from one chunk of staging table `s`, joined on the key."""
        assignments = ", ".join(
            f"{self._stored(name)} = {value}" for name, value in values.items()
        )
        join_condition = f't.{KEY} = s."{KEY}" AND s."chunk" = {chunk}'
        if self.url.startswith("jdbc:postgresql:"):
            return f"UPDATE {self.table} t SET {assignments} FROM {staging_table} s WHERE {join_condition} AND ({only_if})"
        return (
            f"MERGE INTO {self.table} t USING {staging_table} s ON {join_condition} "
            f"WHEN MATCHED AND ({only_if}) THEN UPDATE SET {assignments}"
        )

    @contextmanager
    def statement(self) -> Iterator[Any]:
        """Yield a JDBC statement on a dedicated connection in auto-commit mode."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection.createStatement()
        finally:
            connection.close()

    def _load(
        self, source: str, columns: Sequence[str], predicates: list[str] | None = None
    ) -> DataFrame:
        properties = {
            **self.properties,
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
        }
        df = self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=properties
        )
        return df.selectExpr(
            *[
                f"cast({self._stored(name)} AS {LOCATION_SCHEMA[name].dataType.simpleString()}) AS {name}"
                for name in columns
            ]
        )

    def _merge(
        self,
        df: DataFrame,
        row_count: int,
        constants: dict[str, str],
        only_if: str = "1 = 1",
    ) -> int:
        """Update rows with matching keys from the columns of `df` and `constants`, and return the number updated."""
        if not row_count:
            return 0
        staging_table = f"placewright_{uuid.uuid4().hex}"
        num_chunks = math.ceil(row_count / self.rows_per_transaction)
        staged_df = df.withColumn("chunk", F.pmod(F.xxhash64(KEY), F.lit(num_chunks)))
        properties = {**self.properties, "numPartitions": str(self.connections)}
        with self.statement() as statement:
            max_key_length = self._described(statement, [KEY]).getPrecision(1)
            if max_key_length not in _UNLIMITED:
                # A key too long for the target column cannot match any row, and must not fail the batch.
                staged_df = staged_df.filter(F.length(KEY) <= max_key_length)
                properties["createTableColumnTypes"] = (
                    f"{KEY} VARCHAR({max_key_length})"
                )
            staged_df.limit(0).write.jdbc(
                self.url, staging_table, properties=properties
            )
            try:
                statement.execute(
                    f"ALTER TABLE {staging_table} ADD COLUMN copy_no BIGINT GENERATED ALWAYS AS IDENTITY"
                )
                staged_df.write.jdbc(self.url, staging_table, "append", properties)
                self._drop_repeats(statement, staging_table)
                values = constants | self._staged_values(
                    statement, [name for name in df.columns if name != KEY]
                )
                updates = (
                    self.update_sql(staging_table, chunk, values, only_if)
                    for chunk in range(num_chunks)
                )
                return sum(map(statement.executeUpdate, updates))
            finally:
                statement.execute(f"DROP TABLE {staging_table}")

    @staticmethod
    def _drop_repeats(statement: Any, staging_table: str) -> None:
        """Deduplicate the staging table. A task retried after committing inserts duplicates, which MERGE rejects."""
        statement.execute(
            f'CREATE INDEX {staging_table}_key ON {staging_table} ("chunk", "{KEY}", copy_no)'
        )
        statement.execute(
            f"DELETE FROM {staging_table} s WHERE copy_no > (SELECT min(copy_no) FROM {staging_table} o "
            f'WHERE o."chunk" = s."chunk" AND o."{KEY}" = s."{KEY}")'
        )

    def _staged_values(self, statement: Any, columns: list[str]) -> dict[str, str]:
        """Return a SQL expression per staged column, with a cast where the target has a JSON type such as jsonb."""
        if not columns:
            return {}
        metadata = self._described(statement, columns)
        target_types = {
            name: metadata.getColumnTypeName(position)
            for position, name in enumerate(columns, 1)
        }
        return {
            name: (
                f'CAST(s."{name}" AS {type_name})'
                if type_name.lower().startswith("json")
                else f's."{name}"'
            )
            for name, type_name in target_types.items()
        }

    def _described(self, statement: Any, columns: list[str]) -> Any:
        """Return the JDBC ResultSetMetaData for the given columns."""
        select_list = ", ".join(self._stored(name) for name in columns)
        return statement.executeQuery(
            f"SELECT {select_list} FROM {self.table} WHERE 1 = 0"
        ).getMetaData()

    def _stored(self, name: str) -> str:
        return self.provider_prefix + name if name in PROVIDER_COLUMNS else name

    def _key_ranges(self) -> list[str]:
        """Return predicates that range-partition all keys across connections, evenly for upper-case hex hashes."""
        boundaries = sorted(
            {
                f"{256 * index // self.connections:02X}"
                for index in range(1, self.connections)
            }
        )
        lower_bounds = ["1 = 1", *[f"{KEY} >= '{boundary}'" for boundary in boundaries]]
        upper_bounds = [*[f"{KEY} < '{boundary}'" for boundary in boundaries], "1 = 1"]
        return [
            f"{lower} AND {upper}"
            for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
        ]


def _timestamp_literal(timestamp: datetime) -> str:
    return f"CAST('{timestamp.isoformat(sep=' ')}' AS TIMESTAMP)"


def _pending_sql(stale_before: datetime, strict: bool = False, alias: str = "") -> str:
    """Return `functions.status.is_pending` as SQL. Uses length() because some databases treat spaces as equal to ''."""
    status = f"{alias}enrichment_status"
    is_enabled = f"{alias}enrichment_enabled = true"
    is_never_enriched = f"{is_enabled} AND ({status} IS NULL OR length({status}) = 0)"
    is_pending = f"({is_never_enriched}) OR {alias}last_update_dttm < {_timestamp_literal(stale_before)}"
    return (
        f"({is_pending}) AND {is_enabled} AND ({status} IS NULL OR {status} <> '{IN_PROCESS}')"
        if strict
        else is_pending
    )
