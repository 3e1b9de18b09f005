"""Defaults and dimension lookups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstar.functions.columns import exact


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs of the named columns in one projection.

    A default must have its column's type: a numeric key defaults to a number,
    a text key to text.
    """
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


# Parts into which the rows of one key are dealt where a single key can hold a large share of them.
SALTS = 16
_SALT = "_salt"


def join_spread(df: DataFrame, lookup: DataFrame, on: str, how: str = "left") -> DataFrame:
    """Join ``df`` to a lookup side on ``on``, with each key's rows dealt over several tasks.

    The part of a row follows from its content, so it is the same when a task is
    repeated; the lookup side, which should have few rows for each key, is
    repeated for every part. Either side may still be broadcast where Spark finds
    it small.
    """
    dealt = df.withColumn(_SALT, F.pmod(F.xxhash64(*[exact(c) for c in df.columns]), F.lit(SALTS)))
    every = lookup.withColumn(_SALT, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    return dealt.join(every, [on, _SALT], how).drop(_SALT)


def lookup_key(df: DataFrame, dim: DataFrame, on: str, dim_key: str, alias: str, default) -> DataFrame:
    """Add ``alias``: the dimension key that ``df[on]`` matches, else ``default``.

    The dimension must be unique on ``dim_key``; use :func:`match_counts` for a
    dimension that is not. A NULL ``on`` never matches.
    """
    keys = dim.select(F.col(dim_key).alias(f"_match_{alias}"))
    joined = df.join(keys, df[on] == keys[f"_match_{alias}"], "left")
    return joined.withColumn(alias, F.coalesce(F.col(f"_match_{alias}"), F.lit(default))).drop(f"_match_{alias}")


def match_counts(dim: DataFrame, dim_key: str, count_name: str) -> DataFrame:
    """Rows per non-NULL key of a dimension that may repeat keys.

    Joining this instead of the dimension itself tells each fact row how many
    dimension rows it matches without multiplying rows in the join.
    """
    return dim.where(F.col(dim_key).isNotNull()).groupBy(dim_key).agg(F.count(F.lit(1)).alias(count_name))
