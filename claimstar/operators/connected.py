"""Connected components of links between values, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstar.sources.locations import scratch_path


def _stored(links: DataFrame) -> DataFrame:
    """Write the links once to the shared scratch folder and read them back, which also cuts their lineage."""
    path = scratch_path(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest of them: the larger neighbours, or the smaller ones."""
    if large:
        both = links.unionByName(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        lowest = _stored(both.groupBy("node").agg(F.least(F.min("parent"), F.col("node")).alias("lowest")))
        hung = both.where("parent > node").join(lowest, "node").select(F.col("parent").alias("node"), "lowest")
    else:
        lowest = _stored(links.groupBy("node").agg(F.min("parent").alias("lowest")))
        others = links.join(lowest, "node").where("parent <> lowest").select(F.col("parent").alias("node"), "lowest")
        hung = others.unionByName(lowest)
    return hung.withColumnRenamed("lowest", "parent").distinct()


def components(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with ``parent``, the smallest value it is connected to.

    ``links`` has columns ``node`` and ``parent``. The smallest values themselves
    are in no row. Large-star and small-star steps alternate until nothing
    changes, which takes a number of steps that grows with the logarithm of the
    component size. A node with very many links is aggregated before it is moved. Its
    smallest neighbour is written before the links are joined to it, as Spark splits the
    links of a hot node only if the other side comes from a table.
    """
    low, high = F.least("node", "parent"), F.greatest("node", "parent")
    links = _stored(links.where("node <> parent").select(high.alias("node"), low.alias("parent")).distinct())
    state = None
    while True:
        row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            return links
        state = tuple(row)
        links = _stored(_star(_stored(_star(links, large=True)), large=False))
