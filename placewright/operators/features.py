"""Sparse text features, train/test splitting and model training for Spark ML."""

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewright.schemas import KEY

NUM_FEATURES = 1 << 16
_MIN_ROWS_PER_TASK = 20_000


def held_out() -> Column:
    """Return whether a row is in the holdout set. The split is key-based, so it is stable as the table grows."""
    return F.expr(f"right({KEY}, 1) IN ('0', '1', '2')")


def is_sampled(sample_size: int, total_rows: int) -> Column:
    """Return a predicate that samples about `sample_size` of `total_rows` rows by hashing the key."""
    return F.xxhash64(KEY) / 2.0**64 + 0.5 <= sample_size / max(total_rows, 1)


def namespaced_terms(namespace: str, texts: Column) -> Column:
    """Hash each text with `namespace`, so that equal texts in different namespaces produce different terms."""
    return F.transform(texts, lambda text: F.hash(F.lit(namespace), text))


def positional_terms(*expressions: str) -> Column:
    """Hash each SQL expression with its position in the list to produce a term. Nulls also produce a term."""
    terms = [
        f"hash({index}, {expression})" for index, expression in enumerate(expressions)
    ]
    return F.expr(f"array({', '.join(terms)})")


def with_features(
    df: DataFrame, terms: Column, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Add a binary `features` vector for the row's terms. Feature hashing keeps model size independent of the data."""
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(df.withColumn("_terms", terms)).drop("_terms")


def fit_and_save(
    learner: LogisticRegression, training: DataFrame, count: int, path: str
) -> LogisticRegressionModel:
    """Fit a model on the `count` training rows, save it to `path`, and return the reloaded model.

    Each task sends a full gradient per iteration, so tasks are capped at one per core. The model is reloaded because
    a newly fitted one references its session, which cannot be serialized to executors once it has observed metrics.
    """
    num_tasks = min(
        math.ceil(count / _MIN_ROWS_PER_TASK),
        training.sparkSession.sparkContext.defaultParallelism,
    )
    learner.fit(training.coalesce(num_tasks)).save(path)
    return LogisticRegressionModel.load(path)
