"""Look up the geocoder response for each address, from a table of recorded responses or by calling a provider."""

import time
import uuid
from dataclasses import dataclass, replace
from itertools import groupby
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewright.operators.ordered import iter_chunks
from placewright.operators.skew import narrow_to, salted_join
from placewright.schemas import GEOCODER_RESPONSE_SCHEMA, KEY
from placewright.scratch import new_scratch_path
from placewright.session import pickle_modules_by_value
from placewright.sources.folders import BatchLog, Folder
from placewright.sources.provider import ClientFactory, ProviderPool

# Each row's response is parsed after the join, which takes several times as long as the join itself.
_FLATTENING_ROW_COST = 5
_FAILED = "error_code IS NOT NULL"
_SERIES_S = 60


class Geocoder(Protocol):
    """A source of geocoding responses."""

    def answers_for(self, addresses: DataFrame, count: int | None) -> DataFrame:
        """Return at most one (address, response, error_code) per `address`. `count` is the input row count, if known."""

    def for_unit(self, name: str) -> "Geocoder":
        """Return a geocoder scoped to a unit of work, so that a retry under the same name does not repeat paid calls."""


@dataclass(frozen=True)
class RecordedGeocoder:
    """A geocoder backed by a table of recorded responses, with one row per address."""

    answers: DataFrame

    def answers_for(self, addresses: DataFrame, count: int | None) -> DataFrame:
        return narrow_to(self.answers, addresses, "address", count)

    def for_unit(self, name: str) -> Geocoder:
        return self


@dataclass(frozen=True)
class ProviderGeocoder:
    """A geocoder that calls a provider once per distinct address, with up to `workers` concurrent calls.

    `make_client` runs once per worker, on the executors. It returns a function that maps an address to its list of
    results. A call that raises produces a null response and an error code, which is logged to `failed_calls`.

    Calls are billed, so they run in chunks of `calls_per_chunk`, and each chunk's responses are persisted before the
    next starts. Each unit of work has its own response log under `answer_logs`. A lost task repeats only its part of
    a chunk, and a retried unit repeats only the interrupted chunk.

    Each chunk runs as a single stage. Chunks started within the same minute form a series, whose errors are copied
    to `failed_calls` in one batch when the series ends or, failing that, when its unit is retried.
    """

    make_client: ClientFactory
    workers: int = 8
    calls_per_second: float = 0
    calls_per_chunk: int = 10_000
    failed_calls: BatchLog | None = None
    answer_logs: Folder | None = None
    unit: str | None = None

    def for_unit(self, name: str) -> Geocoder:
        return replace(self, unit=name)

    def answers_for(self, addresses: DataFrame, count: int | None) -> DataFrame:
        spark = addresses.sparkSession
        resumable = self.answer_logs and self.unit
        response_log = BatchLog(
            self.answer_logs / self.unit
            if resumable
            else Folder(spark, new_scratch_path(spark))
        )
        logged_addresses = response_log.read(GEOCODER_RESPONSE_SCHEMA).selectExpr(
            "address AS known"
        )
        pending_addresses = addresses.distinct().join(
            logged_addresses, F.expr("address <=> known"), "left_anti"
        )
        pickle_modules_by_value(ProviderPool)
        num_tasks = min(self.workers, spark.sparkContext.defaultParallelism)
        pool = ProviderPool(
            self.make_client, self.workers, num_tasks, self.calls_per_second
        )
        for series in response_log.folder.names("[^_.]*"):
            self._copy_errors(response_log, series)
        chunks = iter_chunks(pending_addresses, self.calls_per_chunk, num_tasks)
        start_time = time.monotonic()
        for _, series_chunks in groupby(
            chunks, lambda _: (time.monotonic() - start_time) // _SERIES_S
        ):
            series = f"series-{uuid.uuid4().hex}"
            for chunk in series_chunks:
                BatchLog(response_log.folder / series).append(
                    chunk.mapInArrow(pool.run, GEOCODER_RESPONSE_SCHEMA)
                )
            self._copy_errors(response_log, series)
        return response_log.read(GEOCODER_RESPONSE_SCHEMA)

    def _copy_errors(self, response_log: BatchLog, series: str) -> None:
        copied_marker = response_log.folder / series / "_errors_copied"
        if self.failed_calls and not copied_marker.exists():
            responses = BatchLog(response_log.folder / series).read(
                GEOCODER_RESPONSE_SCHEMA
            )
            self.failed_calls.append(
                responses.filter(_FAILED).select("address", "error_code"), series
            )
            copied_marker.create()


def look_up(
    df: DataFrame, geocoder: Geocoder, row_id: str = KEY, count: int | None = None
) -> DataFrame:
    """Add the `response` and `error_code` for each row's `location`; both are null if the geocoder has no entry.

    Each input row appears exactly once in the output. `row_id` names a column of unique values. Pass the row count,
    or an upper bound, as `count` to avoid counting the rows.
    """
    responses = geocoder.answers_for(df.selectExpr("location AS address"), count)
    # Responses compress 10x or more on disk, so force a sort-merge join to prevent a broadcast based on file size.
    responses = responses.withColumnRenamed("address", "location").hint("merge")
    if row_id == "location":
        return df.join(responses, "location", "left")
    return salted_join(
        df,
        responses,
        ["location"],
        "left",
        spread_by=[row_id],
        row_cost=_FLATTENING_ROW_COST,
    )
