"""What a new build of the star changes, before its reports are published."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstar.functions import exact
from claimstar.operators import one_row, zero_if_null
from claimstar.plans.fact import STAR_TABLES, Star
from claimstar.sources import TableStore

# Numbers that a build gives out anew, which say nothing about a row.
GENERATED = {"dim_date": ["dim_date_id"], "fact_claims": ["fact_claim_id", "date_id"]}


def row_changes(earlier: DataFrame, later: DataFrame, columns: Sequence[str], key: str | None = None) -> DataFrame:
    """The rows that only one of two tables has, as ``change``, ``before``, ``after`` and ``num_rows``.

    Rows are compared in ``columns``, NULL being equal to NULL, and matched one to one: of
    a row that one table has three times and the other once, two are left over.
    ``change`` is 'removed' for a row of the earlier table, 'added' for one of the
    later; ``num_rows`` is how many such rows there are. With a ``key``, a removed and an
    added row of the same key are one 'changed' row. Where a key has several of both, they
    are paired in the order of their values.

    Equal rows are counted before the shuffle, so a row with very many copies costs no more than others.
    """
    row = F.struct(*map(exact, columns)).alias("row")
    sides = earlier.select(row, F.lit(-1).alias("n")).unionByName(later.select(row, F.lit(1).alias("n")))
    left = sides.groupBy("row").agg(F.sum("n").alias("n")).where("n <> 0").withColumn("new", F.col("n") > 0)
    if key:
        # One row for each copy, numbered among those of its key and side.
        left = left.withColumn("n", F.explode(F.array_repeat(F.lit(1), F.abs("n").cast("int"))))
        place = F.row_number().over(Window.partitionBy(F.col("row")[key], "new").orderBy("row"))
        left = left.withColumn("place", place).groupBy(F.col("row")[key].alias("key"), "place")
        left = left.agg(F.max(F.when(~F.col("new"), F.col("row"))).alias("before"), F.max(F.when(F.col("new"), F.col("row"))).alias("after"), F.lit(1).alias("n"))
    else:
        left = left.select(F.when(~F.col("new"), F.col("row")).alias("before"), F.when(F.col("new"), F.col("row")).alias("after"), "n")
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return left.select(change.alias("change"), "before", "after", F.abs("n").cast("long").alias("num_rows"))


def compare_stars(spark: SparkSession, earlier: Star, later: Star, target: str) -> DataFrame:
    """Store what differs between two stars under ``target``; per star table the rows added, removed, changed and unchanged.

    The differences of a table are stored as ``<table>_changes``, in the form of
    :func:`row_changes`. Dimension rows are matched by their key, dates by the day. Fact rows have
    no key of their own, so they are only added or removed. Generated numbers are not compared.
    """
    store = TableStore(spark, target)
    tables, differences = later.tables(), {}
    for name, before in earlier.tables().items():
        columns = [column for column in before.columns if column not in GENERATED.get(name, [])]
        key = None if name == "fact_claims" else columns[0]
        differences[f"{name}_changes"] = row_changes(before, tables[name], columns, key)
    versions = store.write_all(differences)
    store.commit(list(versions.values()))

    def counts(name: str) -> DataFrame:
        changes = store.read_version(versions[f"{name}_changes"])
        of_kind = [zero_if_null(F.sum(F.when(F.col("change") == kind, F.col("num_rows")))).alias(kind) for kind in ("added", "removed", "changed")]
        found = one_row(changes.agg(*of_kind), tables[name].agg(F.count(F.lit(1)).alias("rows")))
        unchanged = F.col("rows") - F.col("added") - F.col("changed")
        return found.select(F.lit(name).alias("table_name"), "added", "removed", "changed", unchanged.alias("unchanged"))

    return reduce(DataFrame.unionByName, map(counts, STAR_TABLES))
