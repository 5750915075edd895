"""Materialize intermediate results in the shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that spark.checkpoint.dir names. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="placewright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/placewright-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_count(df: DataFrame, where: str = "true") -> tuple[DataFrame, int]:
    """Like `materialize`, but also count the rows that match a SQL predicate in the same pass."""
    observation = Observation()
    return (
        materialize(df.observe(observation, F.expr(f"count_if({where}) AS rows"))),
        observation.get["rows"],
    )


def write_scratch_table(df: DataFrame) -> tuple[DataFrame, int]:
    """Write the DataFrame as a Parquet table in the checkpoint directory, and return it with its row count.

    Prefer this to `materialize` for long loops and wide rows. A checkpoint inherits its plan's size estimate, which
    multiplies with every join, whereas a Parquet table gets fresh size statistics and supports column pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), observation.get["rows"]
