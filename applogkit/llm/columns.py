"""Small column helpers of the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed(df: DataFrame, keep: list[str], **columns: Column) -> DataFrame:
    """``df`` with its columns ``keep`` and the new ``columns``, each evaluated once per row.

    The values pass through a generator, which the optimizer neither merges with
    later projections nor copies into higher-order functions that use them.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))))


def total(array: Column, kind: str = "bigint") -> Column:
    """Sum of an array's elements; 0 for an empty one."""
    return F.aggregate(array, F.lit(0).cast(kind), lambda a, x: a + x)
