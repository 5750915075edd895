"""Directory operations and atomic writes on any Hadoop file system.

Output is written to a hidden staging directory and then renamed into place, so readers never see a partial write.
Like Spark's streaming checkpoints, this requires a file system with atomic renames.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class Folder:
    """A Hadoop path with file system operations that PySpark does not expose."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI of the path."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._hadoop_path)

    def size(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._files.getContentSummary(self._hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._hadoop_path)

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern."""
        return [
            entry.getPath().getName()
            for entry in self._files.globStatus((self / pattern)._hadoop_path)
        ]

    def last_number(self, prefix: str) -> int:
        """Return the highest zero-padded numeric suffix of entries starting with `prefix`, or 0 if there are none."""
        entries = self._files.globStatus((self / f"{prefix}*")._hadoop_path)
        return (
            int(entries[len(entries) - 1].getPath().getName().removeprefix(prefix))
            if entries
            else 0
        )

    def read_text(self, name: str) -> str:
        """Read a small text file in the directory."""
        stream = self._files.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def draft(self) -> Iterator["Draft"]:
        """Yield a new hidden staging subdirectory, which is deleted on exit unless it was published."""
        draft = Draft(self)
        try:
            yield draft
        finally:
            self._files.delete(draft._hadoop_path, True)


class Draft(Folder):
    """A staging directory that is hidden from readers until it is published."""

    def __init__(self, parent: Folder):
        self._parent = parent
        self._name = f"_draft-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self._name}")

    def write(self, rows: DataFrame, **options: Any) -> int:
        """Write the rows as Parquet and return the row count."""
        observation = Observation()
        rows.observe(observation, F.count("*").alias("rows")).write.save(
            self.path, "parquet", **options
        )
        return observation.get["rows"]

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to the staging directory."""
        stream = self._files.create((self / name)._hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, name: str) -> bool:
        """Atomically rename the staging directory to `name`. If that exists, change nothing and return False."""
        target = self._parent / name
        if target.exists():
            return False
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot rename {self.path} to {target.path}")
        # If a concurrent writer created the target first, Hadoop has moved the staging directory inside it.
        nested = target / self._name
        if nested.exists():
            self._files.rename(nested._hadoop_path, self._hadoop_path)
            return False
        return True


class BatchLog:
    """An append-only Parquet table with one subdirectory per batch."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def has(self, batch_name: str) -> bool:
        """Return whether a batch with this name exists."""
        return (self.folder / batch_name).exists()

    def append(
        self, rows: DataFrame, batch_name: str | None = None, keep_empty: bool = False
    ) -> int:
        """Append a batch and return the rows added as a count. Idempotent by name; skips empty batches by default."""
        batch_name = batch_name or unique_batch_name()
        if self.has(batch_name):
            return 0
        with self.folder.draft() as draft:
            row_count = draft.write(rows)
            return (
                row_count
                if (row_count or keep_empty) and draft.publish(batch_name)
                else 0
            )

    def append_new(self, rows: DataFrame, id_column: str) -> int:
        """Append the rows whose ID is not already in the table, and return their count."""
        existing_ids_df = self.read(rows.schema).select(id_column)
        return self.append(
            rows.join(existing_ids_df, id_column, "left_anti").select(*rows.columns)
        )

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all published batches."""
        spark = self.folder.spark
        if not self.folder.exists():
            return empty_dataframe(spark, schema)
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self.folder.path)
        )


def unique_batch_name() -> str:
    """Generate a unique name for a batch that is never replayed."""
    return f"run-{uuid.uuid4().hex}"


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
