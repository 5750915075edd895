"""Resolves a data folder and settings to the tables, topics and geocoder that a job uses.

The data folder is read-only. All job output goes to the work folder:

    tables/NAME       stored tables; ref_location is seeded from the data folder
    topics/NAME       request and result messages
    quarantine/NAME   rejected input with the rejection reason
    calls/NAME        provider responses cached per batch or run, to avoid paying for a call twice
    logs/NAME         other append-only output
    exports/NAME      files for downstream systems
    models/NAME       trained models, one folder per run
    progress/NAME     streaming checkpoints

Messages are read from the data folder's recorded logs until the work folder has the corresponding topic.
"""

import pkgutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placewright.operators.lookup import Geocoder, ProviderGeocoder, RecordedGeocoder
from placewright.operators.messages import replace_provider_prefix
from placewright.progress import log_progress
from placewright.schemas import (
    APPLIED_RESULT_SCHEMA,
    INPUT_SCHEMAS,
    KEY,
    LOCATION_COMMENT,
    STORED_LOCATION_SCHEMA,
    WORKER_OFFSET_SCHEMA,
)
from placewright.scratch import new_scratch_path
from placewright.session import REQUIRED_CONFIG
from placewright.settings import Settings
from placewright.sources.database import LocationDatabase
from placewright.sources.folders import BatchLog, Folder
from placewright.sources.inputs import InputTable
from placewright.sources.locations import (
    DatabaseLocations,
    LocationStore,
    ParquetLocations,
)
from placewright.sources.provider import ClientFactory, WebClient
from placewright.sources.stored_table import StoredTable
from placewright.sources.topics import FolderTopic, KafkaTopic, Topic

# Default Kafka topic names, used unless overridden in the settings.
_KAFKA_TOPICS = {
    "request_messages": "geocode_input",
    "result_messages": "geocode_output",
}


class Workspace:
    """The Spark session, settings, sources and sinks for one job run."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings):
        self.spark = spark
        self.settings = settings
        self._data = Folder(spark, str(data_dir))
        self._named_topics = {
            "request_messages": settings.request_topic,
            "result_messages": settings.result_topic,
        }
        for option, value in REQUIRED_CONFIG.items():
            spark.conf.set(option, value)

    @cached_property
    def work(self) -> Folder:
        """The configured work folder, or a new one in the cluster's shared scratch folder."""
        path = self.settings.work_dir or new_scratch_path(self.spark)
        if not self.settings.work_dir:
            log_progress("workspace", work_dir=path)
        return Folder(self.spark, path)

    def connected(self) -> "Workspace":
        """Return a workspace whose stages consume each other's topics instead of the data folder's recorded logs."""
        request_topic = self.sink("request_messages")
        result_topic = self.sink("result_messages")
        if not self.settings.kafka_host:
            request_topic.folder.create()
            result_topic.folder.create()
        topic_settings = {
            "request_topic": request_topic.name,
            "result_topic": result_topic.name,
        }
        settings = replace(self.settings, work_dir=self.work.path, **topic_settings)
        return Workspace(self.spark, self._data.path, settings)

    def input_table(self, name: str) -> InputTable:
        """Return an input table from the data folder, unless the settings override its path."""
        override_path = (
            self.settings.answer_table if name == "geocoder_answers" else None
        )
        folder = (
            Folder(self.spark, override_path)
            if override_path
            else self._data / f"{name}.parquet"
        )
        return InputTable(folder, INPUT_SCHEMAS[name])

    def source(self, name: str) -> InputTable | Topic | LocationStore:
        """Return the named input table, or the topic, stored table or database configured to replace it."""
        settings = self.settings
        if name == "ref_location" and (
            settings.work_dir or settings.location_table or settings.database_url()
        ):
            return self.location_store
        if name in self._named_topics and self._has_topic(name):
            return self.sink(name)
        return self.input_table(name)

    def read(self, name: str) -> DataFrame:
        """Read a source with its declared schema."""
        return self._with_plain_fields(self.source(name).read(), name)

    def locations(self) -> DataFrame:
        """Read the current location table with its 45 columns."""
        return self.read("ref_location")

    def read_spread(self, name: str) -> DataFrame:
        """Read a source, repartitioned as needed for expensive per-row processing."""
        return self.spread(self.read(name), name)

    def stream(self, name: str) -> DataFrame:
        """Read messages or scraped records as a streaming DataFrame."""
        stream_df = self._with_plain_fields(
            self.source(name).stream(self.settings.batch_limit), name
        )
        return self.spread(stream_df, name) if name in self._named_topics else stream_df

    def spread(self, df: DataFrame, name: str) -> DataFrame:
        """Repartition for expensive per-row processing if the source is an input table. See `InputTable.spread`."""
        source = self.source(name)
        return source.spread(df) if isinstance(source, InputTable) else df

    def sink(self, name: str) -> Topic:
        """Return the output topic for the given message type."""
        settings = self.settings
        configured_topic = self._named_topics.get(name)
        if settings.kafka_host:
            topic = configured_topic or _KAFKA_TOPICS.get(name, name)
            return KafkaTopic(
                self.spark, settings.kafka_host, topic, settings.kafka_start
            )
        return FolderTopic(
            Folder(self.spark, configured_topic)
            if configured_topic
            else self.work / "topics" / name
        )

    @cached_property
    def location_table(self) -> StoredTable:
        """The writable location table, seeded from the data folder."""
        if self.settings.database_url():
            raise ValueError(
                "this job changes a location table in files, but the settings name a database"
            )
        override_path = self.settings.location_table
        folder = (
            Folder(self.spark, override_path)
            if override_path
            else self.work / "tables" / "ref_location"
        )
        seed = self.input_table("ref_location").folder
        return StoredTable(
            folder,
            STORED_LOCATION_SCHEMA,
            KEY,
            seed,
            LOCATION_COMMENT,
            self.settings.buckets,
        )

    @cached_property
    def location_store(self) -> LocationStore:
        """The location store for the stages, backed by the database if configured, otherwise by `location_table`."""
        settings = self.settings
        if not (url := settings.database_url()):
            return ParquetLocations(self.location_table)
        properties = settings.database_properties()
        database = LocationDatabase(
            self.spark,
            url,
            settings.database_table,
            properties,
            settings.provider_prefix,
        )
        return DatabaseLocations(
            database, self.table("database_applied", APPLIED_RESULT_SCHEMA, KEY)
        )

    @cached_property
    def worker_offsets(self) -> StoredTable:
        """The workers' consumer offsets for each partition of the request topic.

        Offsets are seeded from the data folder, except for the work folder's own topic, whose message ids differ.
        """
        if (
            self.source("request_messages").name
            == (self.work / "topics" / "request_messages").uri()
        ):
            return self.table("topic_offsets", WORKER_OFFSET_SCHEMA, "partition_id")
        offsets_folder = self.input_table("worker_offsets").folder
        seed = offsets_folder if offsets_folder.exists() else None
        return self.table("worker_offsets", WORKER_OFFSET_SCHEMA, "partition_id", seed)

    def table(
        self,
        name: str,
        schema: StructType,
        key: str | None = None,
        seed: Folder | None = None,
    ) -> StoredTable:
        """Return the named stored table in the work folder."""
        return StoredTable(self.work / "tables" / name, schema, key, seed)

    def publish(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the named table with `df` as a new version and return the stored rows."""
        table = self.table(name, (df.drop(partition_by) if partition_by else df).schema)
        table.open().replace(df, partition_by=partition_by)
        return table.read()

    def quarantine(self, name: str) -> BatchLog:
        """Return the quarantine log for an input table's rejected rows."""
        return BatchLog(self.work / "quarantine" / name)

    def log(self, name: str) -> BatchLog:
        """Return the named append-only table in the work folder."""
        return BatchLog(self.work / "logs" / name)

    def model_path(self, name: str) -> str:
        """Return a unique output path for this run's model."""
        return (
            self.work
            / "models"
            / name
            / f"{self.settings.now():%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
        ).path

    def geocoder(self) -> Geocoder:
        """Return a geocoder for the configured provider or web service, falling back to recorded responses."""
        if self.settings.provider or self.settings.geocoder_url:
            return self.provider()
        return RecordedGeocoder(self.read("geocoder_answers"))

    def provider(self, client_factory: ClientFactory | None = None) -> Geocoder:
        """Build a geocoder that calls a provider using `client_factory`, defaulting to the configured client."""
        settings = self.settings
        if not client_factory and settings.provider:
            client_factory = pkgutil.resolve_name(settings.provider)
        if not client_factory:
            if not (settings.geocoder_url and settings.api_key):
                raise ValueError(
                    "name a geocoder: set PROVIDER, or GEOCODER_URL and API_KEY"
                )
            client_factory = partial(WebClient, settings.geocoder_url, settings.api_key)
        limits = settings.workers, settings.calls_per_second, settings.calls_per_chunk
        return ProviderGeocoder(
            client_factory, *limits, self.log("failed_calls"), self.work / "calls"
        )

    @contextmanager
    def resumable(self, job_name: str, geocoder: Geocoder) -> Iterator[Geocoder]:
        """Yield a geocoder scoped to one job run. If the block fails, the next run reuses its cached responses."""
        runs_folder = self.work / "calls" / job_name
        run_number = runs_folder.last_number("done-") + 1
        yield geocoder.for_unit(f"{job_name}/run-{run_number:06d}")
        if runs_folder.exists():
            (runs_folder / f"done-{run_number:06d}").create()

    def _has_topic(self, name: str) -> bool:
        """Return whether a topic is configured, or the work folder's topic exists or is the only possible source."""
        if self.settings.kafka_host or self._named_topics[name]:
            return True
        if not self.settings.work_dir:
            return False
        return (self.work / "topics" / name).exists() or not self.input_table(
            name
        ).folder.exists()

    def _with_plain_fields(self, df: DataFrame, name: str) -> DataFrame:
        return (
            replace_provider_prefix(df, self.settings.provider_prefix, "")
            if name == "result_messages"
            else df
        )
