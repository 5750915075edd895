"""Tests for file-backed topics and the conversion between messages and Kafka records."""

from dataclasses import replace
from datetime import UTC

from placewright.schemas import KEY, MESSAGE_SCHEMA
from placewright.sources.folders import Folder
from placewright.sources.topics import FolderTopic, from_kafka, to_kafka
from placewright.sources.workspace import Workspace
from tests.support import NOW, collect_by_key, make_request

KAFKA_RECORD_SCHEMA = "value binary, partition int, offset long, timestamp timestamp, headers array<struct<key:string,value:binary>>"


def test_message_ids_increase_monotonically(spark, tmp_path):
    topic = FolderTopic(Folder(spark, str(tmp_path)))
    for start, end in [(0, 10), (10, 10), (10, 20)]:
        messages_df = spark.range(start, end, 1, 3).selectExpr(
            f"string(id) AS {KEY}", "string(id) AS payload"
        )
        assert topic.send(messages_df, NOW) == end - start
    payloads_by_id = collect_by_key(topic.read(), "payload", "message_id")
    assert [
        int(payloads_by_id[message_id]) for message_id in sorted(payloads_by_id)
    ] == list(range(20))


def test_replayed_batch_is_forwarded_once(spark, tmp_path):
    topic = FolderTopic(Folder(spark, str(tmp_path)))
    batch_df = spark.createDataFrame([make_request(1, "a")], MESSAGE_SCHEMA)
    assert [topic.forward(batch_df, "batch-0"), topic.forward(batch_df, "batch-0")] == [
        1,
        0,
    ]
    assert topic.read().count() == 1


def test_messages_round_trip_through_kafka_records(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    record = to_kafka(
        spark.createDataFrame(
            [("clé", '["clé", "大路"]')], f"{KEY} string, payload string"
        )
    ).first()
    assert record == ("clé".encode(), '["clé", "大路"]'.encode())

    consumed_rows = [
        (record.value, partition, 7, NOW.replace(tzinfo=UTC), None)
        for partition in (0, 1)
    ]
    consumed_df = spark.createDataFrame(consumed_rows, KAFKA_RECORD_SCHEMA)
    messages = collect_by_key(
        from_kafka(consumed_df), ["partition_id", "sent_at", "payload"], "message_id"
    )
    assert sorted(messages.values()) == [
        (partition, NOW, '["clé", "大路"]') for partition in (0, 1)
    ]


def test_result_preserves_request_id_through_kafka(spark):
    record = to_kafka(
        spark.createDataFrame([(42, "a", "{}")], ["message_id", KEY, "payload"])
    ).first()
    consumed_df = spark.createDataFrame(
        [(record.value, 3, 7, NOW, record.headers)], KAFKA_RECORD_SCHEMA
    )
    assert from_kafka(consumed_df).first().message_id == 42


def test_settings_map_to_kafka_source_options(spark, settings, tmp_path):
    kafka_settings = replace(
        settings, kafka_host="broker.invalid:9092", kafka_start="latest"
    )
    topic = Workspace(spark, tmp_path, kafka_settings).sink("request_messages")
    assert topic.stream_options(batch_limit=400) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "geocode_input",
        "startingOffsets": "latest",
        "includeHeaders": "true",
        "minPartitions": "4",
        "maxOffsetsPerTrigger": "400",
    }
    assert topic.stream_options()["maxOffsetsPerTrigger"] == "40000"
