"""Gap-free row numbers in a total order, computed across the cluster.

``row_number()`` over an unpartitioned window moves every row into one task,
and ``monotonically_increasing_id`` leaves gaps. :func:`number_rows` instead

1. expands rows that stand for several identical copies (a ``copies`` column);
2. range-partitions on the full order (plus a copy index, so even a large group
   of identical rows is split), sorts each partition, and writes every row with
   its partition number and its position inside the partition to a scratch
   table in the session's checkpoint folder;
3. reads that table back, counts rows per partition, turns the counts into
   offsets (one row per partition, small enough to broadcast by construction)
   and adds each row's offset to its position.

Positions are written as data, so they cannot shift between jobs, whatever
file splits the table is read back with and whichever executors are lost.
Identical rows are interchangeable, so which copy gets which number does not
change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimstar.functions.columns import exact
from claimstar.sources.locations import scratch_path

# Copies of one row that are made at a time.
CHUNK_ROWS = 1 << 16

COPIES = "_copies"
_COPY = "_copy"
_CHUNK = "_copy_chunk"
_PART = "_range_part"
_ROW_IN_PART = "_row_in_part"
_SIZE = "_part_rows"
_OFFSET = "_part_offset"


def expand_copies(
    df: DataFrame,
    copies: str = COPIES,
    *,
    index: str | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Replace each row by ``df[copies]`` identical rows (rows with fewer than one copy vanish).

    Copies are made in chunks of ``chunk_rows``, so a row with very many copies
    takes no more memory than others. With ``index`` set, each copy carries its
    0-based copy number in that column.
    """
    n = F.col(copies).cast("long")
    cols = [c for c in df.columns if c != copies]
    last_chunk = F.floor((n - 1) / F.lit(chunk_rows)).cast("long")
    chunked = df.where(n >= 1).withColumn(_CHUNK, F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
    start = F.col(_CHUNK) * F.lit(chunk_rows)
    end = F.least(n, start + F.lit(chunk_rows)) - 1
    out = chunked.withColumn(index or _COPY, F.explode(F.sequence(start, end)))
    keep = cols + ([index] if index else [])
    return out.select(*[exact(c) for c in keep])


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    *,
    copies: str | None = None,
    partitions: int | None = None,
    chunk_rows: int = CHUNK_ROWS,
    scratch: str | None = None,
) -> DataFrame:
    """Number rows 1..N without gaps, ascending by ``order_by`` then every other column, NULL last.

    Without ``copies``, identical input rows are first collapsed into one row
    with a count (aggregated before the shuffle). With ``copies``, each input row
    stands for that many identical rows, and the output holds every copy. The
    numbering does not depend on input order or partitioning. Without
    ``partitions``, adaptive execution sizes the range partitions from the data.
    Runs the jobs up to the scratch table when called; the returned DataFrame
    reads that table, written to ``scratch`` (a new folder) or, by default, to a
    new folder in the session's checkpoint folder.
    """
    spark = df.sparkSession
    if copies is None:
        weighted = df.groupBy(*[exact(c) for c in df.columns]).agg(F.count(F.lit(1)).alias(COPIES))
        copies = COPIES
    else:
        weighted = df
    cols = [c for c in weighted.columns if c != copies]
    missing = [c for c in order_by if c not in cols]
    if missing:
        raise ValueError(f"order columns not in the data: {missing}")
    order = list(order_by) + [c for c in cols if c not in order_by]
    keys = [exact(c).asc_nulls_last() for c in order] + [F.col(_COPY).asc()]

    placed_path = scratch or scratch_path(spark, "row-numbers")
    # Range partitioning reads its input twice, so the input is written once.
    weighted_path = f"{placed_path}-input"
    weighted.write.parquet(weighted_path)
    weighted = spark.read.schema(weighted.schema).parquet(weighted_path)
    rows = expand_copies(weighted, copies, index=_COPY, chunk_rows=chunk_rows)
    ranged = (rows.repartitionByRange(partitions, *keys) if partitions else rows.repartitionByRange(*keys))
    ranged = ranged.sortWithinPartitions(*keys)
    part = F.spark_partition_id()
    placed = ranged.select(
        *[exact(c) for c in cols],
        part.alias(_PART),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias(_ROW_IN_PART),
    )
    placed.write.parquet(placed_path)

    placed = spark.read.schema(placed.schema).parquet(placed_path)
    sizes = placed.groupBy(_PART).agg(F.count(F.lit(1)).alias(_SIZE))
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select(_PART, (F.sum(_SIZE).over(running) - F.col(_SIZE)).alias(_OFFSET))
    numbered = placed.join(F.broadcast(offsets), _PART)
    ident = (F.col(_OFFSET) + F.col(_ROW_IN_PART) + F.lit(1)).cast("long").alias(name)
    return numbered.select(ident, *[exact(c) for c in cols])
