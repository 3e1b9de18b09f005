"""Latest row per key and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_latest_rank"


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep, for each key, the first row under ``order_by``, whole.

    ``order_by`` should be a total order on the rows of a key, or the row kept
    for a tie is arbitrary. NULL keys form one group, as in ``GROUP BY``.

    Spark plans ``row_number() == 1`` with a partial ``WindowGroupLimit`` before
    the shuffle, so each map task sends at most one row per key: a key that holds
    a large share of the rows does not flood its reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """At most ``k`` rows, first under ``order_by``; ties at the cut are cut, not kept.

    Planned as ``TakeOrderedAndProject``: each task keeps only its own top ``k``.
    """
    return df.orderBy(*order_by).limit(k)
