"""Batch and streaming access to read-only Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placewright.sources.folders import Folder

_MIN_TASK_BYTES = 128 << 10
# Spark does not split files smaller than this across tasks, and never splits a row group.
_MIN_SPLIT_BYTES = 4 << 20
_ROW_GROUP_BYTES = 128 << 20


@dataclass(frozen=True)
class InputTable:
    """A Parquet file or directory with an explicit schema whose first column is the primary key."""

    folder: Folder
    schema: StructType

    @property
    def name(self) -> str:
        """The fully qualified URI, which identifies the table regardless of how its path was specified."""
        return self.folder.uri()

    def read(self) -> DataFrame:
        """Read the table's current contents as a batch DataFrame."""
        return self.folder.spark.read.schema(self.schema).parquet(self.folder.path)

    def stream(self, batch_limit: int = 0) -> DataFrame:
        """Stream files as they arrive. Micro-batches are capped at `batch_limit` files, or one row group per core."""
        spark, path = self.folder.spark, self.folder.path
        batch_bytes = _ROW_GROUP_BYTES * spark.sparkContext.defaultParallelism
        limit_options = (
            {"maxFilesPerTrigger": batch_limit}
            if batch_limit
            else {"maxBytesPerTrigger": batch_bytes}
        )
        reader = spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, **limit_options
        )
        # The file source accepts only directories and globs, so pass a single file as a glob that matches only it.
        return reader.parquet(
            f"{path[:-1]}[{path[-1]}]" if self.folder.is_file() else path
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition rows from this table before expensive work if its scan would leave most cores idle.

        This applies to small tables with few row groups. Large tables are scanned in parallel and are not shuffled.
        """
        num_cores = self.folder.spark.sparkContext.defaultParallelism
        num_files, total_bytes = self.folder.size()
        num_partitions = min(num_cores, total_bytes // _MIN_TASK_BYTES)
        if (
            not num_files
            or 2 * num_files > num_partitions
            or total_bytes > num_cores * _ROW_GROUP_BYTES
        ):
            return df
        if (
            total_bytes > _MIN_SPLIT_BYTES
            and 2 * self.read().select(F.spark_partition_id()).distinct().count()
            > num_partitions
        ):
            return df
        return df.repartition(num_partitions, self.schema.names[0])
