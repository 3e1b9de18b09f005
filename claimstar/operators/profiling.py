"""Counting operators for data-quality checks.

Each returns a DataFrame; nothing is collected. Aggregates run in two phases
(partial before the shuffle, final after), so a key or a group of identical rows
that holds a large share of the data is reduced on the map side first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstar.functions.columns import exact


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Keys that occur on more than one row, with their row counts; NULL is a key of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def row_and_distinct_counts(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` and ``distinct_rows`` over all columns, NULLs equal.

    ``COUNT(DISTINCT a, b)`` would skip rows with any NULL, so the distinct rows
    are grouped explicitly.
    """
    groups = df.groupBy(*[exact(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )


def null_counts(df: DataFrame, table: str) -> DataFrame:
    """One row per column: ``source_table``, ``column_name``, ``row_count``, ``null_count``.

    All columns are counted in a single pass, then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("row_count")]
    aggs += [F.sum(exact(c).isNull().cast("long")).alias(f"_nulls_{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_nulls_{i}").alias("null_count"))
            for i, c in enumerate(df.columns)
        ]
    )
    long = wide.select("row_count", F.explode(per_column).alias("_column"))
    return long.select(
        F.lit(table).alias("source_table"),
        F.col("_column.column_name").alias("column_name"),
        "row_count",
        F.coalesce(F.col("_column.null_count"), F.lit(0)).cast("long").alias("null_count"),
    )


def one_row(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates side by side in one row.

    Each frame must hold exactly one row (a global aggregate does) and the
    column names must differ. Works as a union, not a join.
    """
    names = [c for f in frames for c in f.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names repeat: {names}")
    types = {c: t for f in frames for c, t in f.dtypes}
    padded = [
        f.select(*[(F.col(c) if c in f.columns else F.lit(None).cast(types[c])).alias(c) for c in names])
        for f in frames
    ]
    union = padded[0]
    for f in padded[1:]:
        union = union.unionByName(f)
    return union.agg(*[F.max(c).alias(c) for c in names])


def zero_if_null(col: Column | str) -> Column:
    """The count as a bigint, 0 where an aggregate over no rows gave NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0)).cast("long")
