"""Single-pass row validation against named rules."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def violated_rules(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the rule names whose violation condition is true. A null condition is not a violation."""
    return F.array_compact(
        F.array(
            *[F.when(is_violated, name) for name, is_violated in conditions.items()]
        )
    )
