"""Convert legacy ARC files to WARC with payload deduplication, and read WARC files.

Tasks stream each file record by record, so payloads are never shuffled and files are never fully loaded into memory.
Only an index of digests goes through Spark, to identify duplicates. Spark lists the files and Arrow opens them, so
they must be on a file system that both support: a shared mount, HDFS or an object store.
"""

import gzip
import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placewright.llm.archive_formats import (
    CorruptSegment,
    to_warc_record,
    digest,
    parse_arc,
    parse_warc,
    record_id,
    split_http,
    warc_date,
)
from placewright.llm.batches import register_pickle_by_value
from placewright.operators.skew import salted_join
from placewright.scratch import write_scratch_table
from placewright.session import get_shuffle_partitions
from placewright.sources.folders import Folder

_INDEX_SCHEMA = (
    "file string, offset long, record_id string, url string, date string, "
    "http_head string, payload_bytes long, payload_digest string"
)
_REPORT_SCHEMA = "file string, warc_file string, records long, revisits long, damage array<struct<offset: long, problem: string>>"
_RECORD_SCHEMA = (
    "file string, record_id string, record_type string, url string, date string, payload_digest string, "
    "refers_to string, headers map<string, string>, http_head string, payload binary"
)
_BATCH_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 20


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 100,
    order_by: Column | str = "date",
    compression_level: int = 1,
) -> DataFrame:
    """Convert each plain or gzipped ARC file under `source` to a WARC file in the new directory `target`.

    HTTP responses with identical payloads of at least `min_revisit_bytes` are deduplicated across all files: the
    first by `order_by` remains a response and the rest become revisit records that refer to it. `order_by` is an
    expression over `url`, `date` and `http_head`; nulls sort last, and ties are broken by file and offset. Empty and
    very large payloads are converted normally, one record in memory at a time. Corrupt segments are skipped and reported.

    Returns one row per `file`, with its `warc_file`, its `records` and `revisits` counts, and its corrupt segments in
    `damage`. The result is empty if there are no files. Output names and contents are deterministic, so task retries
    are idempotent.
    """
    target_dir = Folder(spark, target)
    if target_dir.exists():
        raise FileExistsError(target)
    files_df = _files(spark, source, "*.{arc,arc.gz}")
    index_df, _ = write_scratch_table(
        _flat_map_rows(files_df, _index_file, _INDEX_SCHEMA)
    )
    candidates_df = index_df.where(F.col("payload_bytes") >= min_revisit_bytes)
    sort_key = F.col(order_by) if isinstance(order_by, str) else order_by
    first_record = F.min(
        F.struct(
            sort_key.isNull(),
            sort_key.alias("rank"),
            "file",
            "offset",
            "record_id",
            "url",
            "date",
        )
    )
    originals_df = candidates_df.groupBy("payload_digest").agg(
        first_record.alias("original"), F.count("*").alias("copies")
    )
    occurrences_df = candidates_df.select(
        "payload_digest", "record_id", "file", "offset"
    )
    revisit = F.struct("offset", "original.record_id", "original.url", "original.date")
    revisits_df = (
        salted_join(
            occurrences_df,
            originals_df.where("copies > 1"),
            ["payload_digest"],
            spread_by=["record_id"],
        )
        .where("record_id <> original.record_id")
        .groupBy("file")
        .agg(F.collect_list(revisit).alias("revisits"))
    )
    target_dir.create()
    target_uri = target_dir.uri()
    # Each row is tiny but represents a whole file, so repartition explicitly to prevent partition coalescing.
    tasks_df = files_df.join(revisits_df, "file", "left").repartition(
        get_shuffle_partitions(spark)
    )
    return write_scratch_table(
        _flat_map_rows(
            tasks_df,
            lambda row: [_convert_file(row, target_uri, compression_level)],
            _REPORT_SCHEMA,
        )
    )[0]


def read_warc(spark: SparkSession, source: str) -> DataFrame:
    """Read the plain or gzipped WARC files under `source`, one row per record. A corrupt file fails the job.

    `headers` holds all headers by lowercase name, and the common ones also have their own columns. The block is split
    into `http_head` (empty for non-HTTP blocks) and `payload` (empty for revisit records).
    """
    records_df = _flat_map_rows(
        _files(spark, source, "*.{warc,warc.gz}"), _read_file, _RECORD_SCHEMA
    )
    return records_df.withColumn("date", F.try_to_timestamp("date"))


def write_archive(
    path: str, records: Iterable[bytes], compression_level: int = 1
) -> None:
    """Write an archive atomically, with each record as a separate gzip member so that readers can seek."""
    fs, path = _resolve_path(path)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for record in records:
            stream.write(gzip.compress(record, compression_level, mtime=0))
    fs.move(temp_path, path)


def _files(spark: SparkSession, source: str, pattern: str) -> DataFrame:
    """List matching paths in a `file` column, distributed across tasks by file size. Contents are not read."""
    listing_df = spark.read.load(
        source, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return listing_df.select(F.col("path").alias("file"))


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), "/:@"))


@contextmanager
def _open_archive(path: str) -> Iterator[BinaryIO]:
    fs, path = _resolve_path(path)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), _BUFFER_BYTES
    ) as stream:
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb")
            if stream.peek(2).startswith(b"\x1f\x8b")
            else stream
        )


def _flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply `func` to each row and flatten the results into Arrow batches of bounded size."""
    register_pickle_by_value()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for result in (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(row)
        ):
            buffer.append(result)
            buffered_bytes += 1000 + len(result.get("payload", b""))
            if buffered_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _index_file(row: dict) -> Iterator[dict]:
    with _open_archive(row["file"]) as stream:
        for record in parse_arc(stream):
            http_head, payload = (
                (b"", b"")
                if isinstance(record, CorruptSegment)
                else split_http(record.block)
            )
            if http_head:
                yield row | {
                    "offset": record.offset,
                    "record_id": record_id(row["file"], record.offset),
                    "url": record.url,
                    "date": warc_date(record.date),
                    "http_head": http_head.decode("latin-1"),
                    "payload_bytes": len(payload),
                    "payload_digest": digest(payload),
                }


def _convert_file(row: dict, target: str, compression_level: int) -> dict:
    source_path = row["file"]
    originals_by_offset = {
        revisit["offset"]: revisit for revisit in row["revisits"] or []
    }
    # The path hash prevents collisions between files with the same name in different directories.
    warc_name = re.sub(
        r"\.arc(\.gz)?$",
        f"-{xxhash.xxh64_hexdigest(source_path.encode())}.warc.gz",
        source_path.rpartition("/")[2],
    )
    report = {
        "file": source_path,
        "warc_file": f"{target}/{warc_name}",
        "records": 0,
        "revisits": len(originals_by_offset),
        "damage": [],
    }

    def convert_records(stream: BinaryIO) -> Iterator[bytes]:
        for record in parse_arc(stream):
            if isinstance(record, CorruptSegment):
                report["damage"].append(vars(record))
            else:
                report["records"] += 1
                yield to_warc_record(
                    record, source_path, originals_by_offset.get(record.offset)
                )

    with _open_archive(source_path) as stream:
        write_archive(report["warc_file"], convert_records(stream), compression_level)
    return report


def _read_file(row: dict) -> Iterator[dict]:
    with _open_archive(row["file"]) as stream:
        for headers, block in parse_warc(stream):
            http_head, payload = split_http(block)
            yield row | {
                "record_id": headers.get("warc-record-id"),
                "record_type": headers.get("warc-type"),
                "url": headers.get("warc-target-uri"),
                "date": headers.get("warc-date"),
                "payload_digest": headers.get("warc-payload-digest"),
                "refers_to": headers.get("warc-refers-to"),
                "headers": list(headers.items()),
                "http_head": http_head.decode("latin-1"),
                "payload": payload,
            }
