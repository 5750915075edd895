"""Parquet directories bucketed by key, enabling shuffle-free joins and bucket pruning on that key.

Spark stores bucketing metadata only in the catalog, so reads and writes go through an external table.
"""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from placewright.sources.folders import Draft, Folder


def write_bucketed(
    rows: DataFrame, draft: Draft, key: str, buckets: int, **options: str
) -> int:
    """Write one sorted file per bucket and return the row count. Input with matching partitioning is not shuffled."""
    spark = rows.sparkSession
    table_name = _table_name(draft)
    writer = rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    writer.saveAsTable(table_name, "parquet", path=draft.uri(), **options)
    row_count = spark.table(table_name).count()
    spark.sql(f"DROP TABLE {table_name}")
    return row_count


def read_bucketed(
    folder: Folder, schema: StructType, key: str, buckets: int
) -> DataFrame:
    """Read a directory written by `write_bucketed` as a bucketed table."""
    spark = folder.spark
    table_name = f"{_table_name(folder)}_{buckets}"
    location = folder.uri().replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet "
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return spark.table(table_name)


def _table_name(folder: Folder) -> str:
    return f"placewright_{hashlib.sha256(folder.uri().encode()).hexdigest()[:24]}"
