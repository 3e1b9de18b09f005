"""Row addresses, scratch tables and span formatting shared by the corpus operators.

Documents can share an id, or have none, and can be exact repeats of each other.
Operators that decide about single rows therefore address a row by the Parquet
file it lies in and its position there, which stays the same whenever the file
is read again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.sources.locations import scratch_path

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]"
ADDRESS = ("file", "position")


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def store_scratch(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back, so that later steps don't repeat its work."""
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def on_disk(docs: DataFrame) -> DataFrame:
    """``docs`` if its rows come straight from files, else a copy of it in the scratch folder."""
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
        return docs
    except AnalysisException:
        return store_scratch(docs, "documents")


def addressed(docs: DataFrame) -> DataFrame:
    """Each row of an :func:`on_disk` table packed as ``doc``, with its address ``file`` and ``position``.

    Packing keeps the table's own columns apart from the operator's, whatever
    they are called.
    """
    source = docs.metadataColumn("_metadata")
    return docs.select(
        F.struct("*").alias("doc"), source["file_path"].alias("file"), source["row_index"].alias("position")
    )


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` (as from :func:`addressed`) without the addresses in ``dropped``, with the table's own columns."""
    return docs.join(dropped.select(*ADDRESS), list(ADDRESS), "left_anti").select("doc.*")


def using(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, even where ``use`` looks at it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def sums_before(numbers: Column) -> Column:
    """For each number of an array, the sum of those before it.

    Appending to an array copies it, so a long one is summed in pieces of about the
    square root of its length, and the pieces' own sums are then added.
    """
    start = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("before"))

    def add(seen: Column, number: Column) -> Column:
        return F.struct((seen["total"] + number).alias("total"), F.array_append(seen["before"], seen["total"]).alias("before"))

    def in_pieces(whole: Column) -> Column:
        step = F.ceil(F.sqrt(F.size(whole))).cast("int")
        firsts = F.sequence(F.lit(1), F.size(whole), step)
        return F.transform(firsts, lambda first: F.aggregate(F.slice(whole, first, step), start, add))

    def joined(pieces: Column) -> Column:
        offsets = F.aggregate(F.transform(pieces, lambda piece: piece["total"]), start, add)["before"]
        return F.flatten(F.zip_with(pieces, offsets, lambda piece, offset: F.transform(piece["before"], lambda n: n + offset)))

    summed = using(numbers, lambda whole: using(in_pieces(whole), joined))
    return F.when(F.size(numbers) > 0, summed).otherwise(F.array().cast("array<int>"))


def spans_text(spans: Column) -> Column:
    """Spans with ``kind``, ``start`` and ``end`` as ``kind:start:end``, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer's file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
