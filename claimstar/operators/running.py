"""Running totals over ordered rows, without one task for a large group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGREGATES = {"sum": (F.sum, lambda a, b: a + b), "min": (F.min, F.least), "max": (F.max, F.greatest)}


def running(df: DataFrame, keys: Sequence[str], part: str, order: Sequence[str], name: str, value: Column, how: str = "sum") -> DataFrame:
    """Add ``name``: the sum, minimum or maximum of ``value`` over the rows of the keys up to this one.

    ``part`` divides each group into stretches that follow each other, such as months;
    ``order`` puts the rows of a stretch in a total order. Stretches are first
    totalled, the totals are carried forward, and each stretch is then run through
    by itself. Keys, ``part`` and ``value`` must not be NULL.
    """
    aggregate, combine = _AGGREGATES[how]
    cut = [*keys, part]
    valued = df.withColumn("_value", value)
    totals = valued.groupBy(*cut).agg(aggregate("_value").alias("_total"))
    before = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*cut, aggregate("_total").over(before).alias("_carried"))
    up_to = aggregate("_value").over(Window.partitionBy(*cut).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    total = F.when(F.col("_carried").isNull(), up_to).otherwise(combine(F.col("_carried"), up_to))
    return valued.join(carried, cut).withColumn(name, total).select(*df.columns, name)
