"""Removal of passages that other documents, or the same one, have had before.

Every three consecutive lines form a window. A window that occurs more than once
in the whole corpus is kept where it occurs first, by document id and line; its
later occurrences are removed. Windows overlap, so the lines they cover are merged
and a repeated passage of any length goes as a whole. A text of one or two lines is one
window, so it goes if an earlier text consists of the same lines. Inside longer
texts, one or two repeated lines, such as headings, stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.llm.common import ADDRESS, addressed, on_disk, read_documents, store_scratch, using

WINDOW = 3


def _ranges(lines: Column) -> Column:
    """Merge sorted line numbers into ranges with ``start`` and ``end`` (exclusive)."""
    starts = lambda numbers: F.filter(numbers, lambda n, i: F.coalesce(F.get(numbers, i - 1) != n - 1, F.lit(True)))
    ends = lambda numbers: F.filter(numbers, lambda n, i: F.coalesce(F.get(numbers, i + 1) != n + 1, F.lit(True)))
    zipped = F.arrays_zip(starts(lines).alias("start"), ends(lines).alias("last"))
    return F.transform(zipped, lambda r: F.struct(r["start"].alias("start"), (r["last"] + 1).alias("end")))


def remove_repeated_lines(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row packed as ``doc``, with ``cleaned`` (the text that stays), ``n_lines`` and ``removed`` line ranges.

    Lines without a word are left out of windows and stay. Blanks around a line
    don't count in the comparison. Where a window's later occurrence overlaps its
    first, the lines they share stay. A line only goes if an equal one comes before
    it, so every line stays somewhere.

    A null text stays null. Rows without an id come after the others; rows with
    the same id are ordered by their place in the table, so of repeated rows the
    first stays whole. Other columns are carried along whatever they are called.
    """
    rows = addressed(on_disk(docs))
    split = F.split(F.col("doc")[text].cast("string"), "\n")
    trimmed = F.transform(split, lambda line, i: F.struct(i.alias("line"), F.btrim(line, F.lit(" \t\x0b\f\r")).alias("text")))
    order = F.struct(F.col("doc")[key].isNull().alias("no_id"), F.col("doc")[key].alias("id"), *ADDRESS)
    lines = rows.select(order.alias("at"), F.filter(trimmed, lambda line: line["text"] != "").alias("lines"))

    def window(i: Column) -> Column:
        shown = [F.get("lines", i + k) for k in range(WINDOW)]
        # Texts of fewer lines have nulls here, which the hashes skip.
        texts = [line["text"] for line in shown]
        # Two hashes make 128 bits, which keeps different windows apart in corpora of any size.
        return F.struct(
            F.xxhash64(*texts).alias("h1"),
            F.xxhash64(F.lit("window"), *reversed(texts)).alias("h2"),
            F.array_compact(F.array(*(line["line"] for line in shown))).alias("covered"),
        )

    last = F.greatest(F.size("lines") - WINDOW, F.lit(0))
    windows = lines.where(F.size("lines") > 0).select("at", F.explode(F.transform(F.sequence(F.lit(0), last), window)).alias("w"))
    windows = store_scratch(windows.select("at", "w.*"), "line-windows")

    place = F.struct("at", "covered")
    repeated = windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Read from a table, the windows can be joined in parts to a passage that very many documents share.
    repeated = store_scratch(repeated, "repeated-windows")
    later = windows.join(repeated, ["h1", "h2"]).where(place != F.col("first"))
    none = F.array().cast("array<int>")
    shared = F.when(F.col("at") == F.col("first.at"), F.col("first.covered")).otherwise(none)
    gone = later.select("at", F.array_except("covered", shared).alias("gone")).groupBy("at").agg(F.collect_set("gone").alias("gone"))
    removed = gone.select(
        F.col("at.file").alias("file"),
        F.col("at.position").alias("position"),
        F.array_sort(F.array_distinct(F.flatten("gone"))).alias("gone"),
    )

    joined = rows.join(removed, list(ADDRESS), "left").withColumn("gone", F.coalesce("gone", none))
    # The lines that stay lie between those that go.
    ends = F.concat(F.array(F.lit(-1)), "gone", F.array(F.size(split)))
    between = lambda x: F.transform(
        F.sequence(F.lit(0), F.size(x["ends"]) - 2),
        lambda i: F.slice(x["lines"], F.get(x["ends"], i) + 2, F.get(x["ends"], i + 1) - F.get(x["ends"], i) - 1),
    )
    stays = F.flatten(using(F.struct(split.alias("lines"), ends.alias("ends")), between))
    whole = F.col("doc")[text].cast("string")
    return joined.select(
        "doc",
        F.when(F.size("gone") == 0, whole).otherwise(F.array_join(stays, "\n")).alias("cleaned"),
        F.coalesce(F.size(split), F.lit(0)).alias("n_lines"),
        _ranges(F.col("gone")).alias("removed"),
    )


def document_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that occurred before, and which lines went."""
    found = remove_repeated_lines(read_documents(spark, tables_dir))
    gone = F.aggregate("removed", F.lit(0), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc.doc_id", F.col("cleaned").alias("text"), "n_lines", gone.alias("n_removed"), "removed")
