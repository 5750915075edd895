"""Helpers for reading corpus tables and building document join keys."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placewright.sources.folders import Folder
from placewright.sources.inputs import InputTable

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`, repartitioning it if the scan is too small to use all cores."""
    folder = Folder(spark, data_dir) / f"{name}.parquet"
    df = spark.read.parquet(folder.path)
    return InputTable(folder, df.schema).spread(df)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder) / name)


def join_verdicts(
    docs: DataFrame, results: DataFrame, condition: Column, how: str
) -> DataFrame:
    """Join narrow per-document results to `docs`, using a shuffle hash join so the texts are streamed, not sorted."""
    return docs.join(results.hint("shuffle_hash"), condition, how)


def make_document_key(*content_cols: Column | str) -> Column:
    """Build a compact join key from `doc_id` and a hash of `content_cols`, usable even with null or duplicate ids.

    Keys sort by `doc_id`, nulls last. They match in a join even when `doc_id` is null.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64(*content_cols).alias("content"),
    )
