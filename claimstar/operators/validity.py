"""Versions of a record over time, and the version that holds on a day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def versions(states: DataFrame, key: str, day: str, attributes: Sequence[str]) -> DataFrame:
    """Join days with equal attributes into versions with ``valid_from`` and ``valid_to``.

    ``states`` has one row per key and day on which the record was known anew. A
    version lasts until the day before the next one; the current one has no end.
    An attribute that returns to an earlier value starts a new version.
    """
    in_time = Window.partitionBy(key).orderBy(day)
    state = F.struct(*attributes)
    changed = states.withColumn("_before", F.lag(state).over(in_time)).where(~F.col("_before").eqNullSafe(state))
    ends = F.date_sub(F.lead(day).over(in_time), 1)
    return changed.select(key, F.col(day).alias("valid_from"), ends.alias("valid_to"), *attributes)


def valid_on(rows: DataFrame, history: DataFrame, key: str, day: str) -> DataFrame:
    """For each distinct non-NULL ``key`` and ``day`` in ``rows``: ``valid_from`` of the version that holds then.

    Days before a key's first version get the first one; keys without a version
    are left out. The days are put between the versions' starts and each takes
    the last start before it, so nothing is joined on a range, and a key with very
    many rows has no more days than the calendar.
    """
    days = rows.select(key, day).where(F.col(key).isNotNull() & F.col(day).isNotNull()).distinct()
    starts = history.select(key, F.col("valid_from").alias(day), F.col("valid_from"))
    placed = starts.unionByName(days.withColumn("valid_from", F.lit(None).cast("date")).withColumn("_asked", F.lit(True)), True)
    so_far = Window.partitionBy(key).orderBy(day, F.col("_asked").asc_nulls_first())
    holds = F.coalesce(F.last("valid_from", ignorenulls=True).over(so_far), F.min("valid_from").over(Window.partitionBy(key)))
    return placed.withColumn("valid_from", holds).where("_asked and valid_from is not null").drop("_asked")
