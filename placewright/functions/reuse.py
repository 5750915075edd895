"""Helpers that prevent Catalyst from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` only once regardless of how often `func` references it."""
    return F.transform(F.array(expr), func)[0]


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring that it is evaluated only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would reparse
    the text for every condition. It cannot inline the output of a generator.
    """
    return df.withColumn(name, F.explode_outer(F.array(expr)))
