"""Message topics that connect the stages, backed by folders of Parquet batches or by Kafka."""

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from placewright.functions.times import timestamp_literal
from placewright.schemas import KEY, MESSAGE_SCHEMA
from placewright.sources.folders import BatchLog, Folder
from placewright.sources.inputs import InputTable

FOLDER_PARTITIONS = 50
_BATCH_PREFIX = "before-"
_MAX_KAFKA_PARTITIONS = 100_000
_MESSAGES_PER_CORE = 10_000
_ID_HEADER = "message_id"


class Topic(Protocol):
    """A log of messages with `message_id`, `partition_id`, `sent_at` and `payload`."""

    @property
    def name(self) -> str:
        """Unique topic identifier. Message ids are comparable only within a topic."""

    def read(self) -> DataFrame:
        """Return all messages currently in the topic."""

    def stream(self, batch_limit: int = 0) -> DataFrame:
        """Return the messages as a streaming DataFrame."""

    def send(self, messages_df: DataFrame, now: datetime) -> int:
        """Append messages with `location_hash` and `payload` columns and return the message count."""

    def forward(self, messages_df: DataFrame, batch_name: str) -> int:
        """Append the output of one micro-batch, which must have all four message columns and `location_hash`."""

    def has(self, batch_name: str) -> bool:
        """Return whether the batch is known to have been forwarded already."""


@dataclass(frozen=True)
class FolderTopic:
    """A folder-backed topic. Batches are published atomically, and replaying a batch is idempotent."""

    folder: Folder

    @property
    def name(self) -> str:
        return self.folder.uri()

    def read(self) -> DataFrame:
        return BatchLog(self.folder).read(MESSAGE_SCHEMA)

    def stream(self, batch_limit: int = 0) -> DataFrame:
        self.folder.create()
        return InputTable(self.folder, MESSAGE_SCHEMA).stream(batch_limit)

    def send(self, messages_df: DataFrame, now: datetime) -> int:
        # Each batch is named after its exclusive upper id bound, which is where the next batch starts.
        first_id = self.folder.last_number(_BATCH_PREFIX)
        numbered_df = messages_df.select(
            (F.monotonically_increasing_id() + first_id).alias("message_id"),
            F.pmod(F.xxhash64(KEY), F.lit(FOLDER_PARTITIONS)).alias("partition_id"),
            timestamp_literal(now).alias("sent_at"),
            "payload",
        )
        observation = Observation()
        with self.folder.draft() as draft:
            count = draft.write(
                numbered_df.observe(observation, F.max("message_id").alias("last"))
            )
            if not count:
                return 0
            ids_available = self.folder.last_number(_BATCH_PREFIX) == first_id
            if ids_available and draft.publish(
                f"{_BATCH_PREFIX}{observation.get['last'] + 1:019d}"
            ):
                return count
        return self.send(messages_df, now)

    def forward(self, messages_df: DataFrame, batch_name: str) -> int:
        return BatchLog(self.folder).append(
            messages_df.select(*MESSAGE_SCHEMA.names), batch_name
        )

    def has(self, batch_name: str) -> bool:
        return BatchLog(self.folder).has(batch_name)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed through Spark's connector. Delivery is at-least-once; consumers tolerate duplicates.

    Messages are keyed by location, so each location's messages share a partition and are ordered by offset. A
    skewed partition is still read by multiple tasks. Forwarded messages keep their id in a header.
    """

    spark: SparkSession
    servers: str
    name: str
    start: str = "earliest"

    def source_options(self, starting_offsets: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "includeHeaders": "true",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }

    def stream_options(self, batch_limit: int = 0) -> dict[str, str]:
        max_offsets = (
            batch_limit
            or _MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return self.source_options(self.start) | {
            "maxOffsetsPerTrigger": str(max_offsets)
        }

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.load(format="kafka", **self.source_options("earliest"))
        )

    def stream(self, batch_limit: int = 0) -> DataFrame:
        return from_kafka(
            self.spark.readStream.load(
                format="kafka", **self.stream_options(batch_limit)
            )
        )

    def send(self, messages_df: DataFrame, now: datetime) -> int:
        return self._produce(messages_df)

    def forward(self, messages_df: DataFrame, batch_name: str) -> int:
        return self._produce(messages_df)

    def has(self, batch_name: str) -> bool:
        return False

    def _produce(self, messages_df: DataFrame) -> int:
        observation = Observation()
        records_df = to_kafka(messages_df).observe(
            observation, F.count("*").alias("rows")
        )
        records_df.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).option("topic", self.name).save()
        return observation.get["rows"]


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, taking the id from the header or deriving it from offset and partition."""
    header_id_expr = f"try_cast(string(get(filter(headers, header -> header.key = '{_ID_HEADER}'), 0).value) AS bigint)"
    return records_df.selectExpr(
        f"coalesce({header_id_expr}, `offset` * {_MAX_KAFKA_PARTITIONS} + `partition`) AS message_id",
        "bigint(`partition`) AS partition_id",
        "timestampadd(MICROSECOND, unix_micros(`timestamp`), TIMESTAMP_NTZ '1970-01-01 00:00:00') AS sent_at",
        "string(value) AS payload",
    )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert messages to UTF-8 Kafka records, adding `message_id` as a header if present."""
    header_expr = f"array(named_struct('key', '{_ID_HEADER}', 'value', binary(string(message_id)))) AS headers"
    header_exprs = [header_expr] if "message_id" in messages_df.columns else []
    return messages_df.selectExpr(
        f"binary({KEY}) AS key", "binary(payload) AS value", *header_exprs
    )
