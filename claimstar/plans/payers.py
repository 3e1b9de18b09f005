"""Spellings of payer names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstar.functions import trimmed

EDITS = 2


def _pieces(extra: int, shifts: range) -> list[Column]:
    """Hashes of a name's three pieces, as a partner with ``extra`` characters less and each piece moved by a shift would cut it."""
    length = F.length("name") - extra
    cuts = [F.floor(length * i / (EDITS + 1)).cast("int") for i in range(EDITS + 2)]
    return [
        F.when(cuts[i] + shift >= 0, F.xxhash64(F.lit(i), length, F.substr("name", cuts[i] + shift + 1, cuts[i + 1] - cuts[i])))
        for i in range(EDITS + 1)
        for shift in shifts
    ]


def payer_name_variants(remittances: DataFrame) -> DataFrame:
    """Pairs of different payer names that one or two edits turn into each other, with the remittances of each.

    An edit inserts, deletes or replaces a character. Names are compared in lower
    case, without blanks around them and with single ones inside; missing and blank
    names are left out.

    Each name is counted once and cut into three pieces. Two edits leave one of them
    as it is, moved by two places at most, so only names that share such a piece are compared.
    """
    name = F.lower(F.regexp_replace(trimmed("eobpayername"), r"[ \t-\r]+", " "))
    names = remittances.groupBy(name.alias("name")).agg(F.count(F.lit(1)).alias("n")).where("name <> ''")
    short = names.select("name", "n", F.explode(F.array_distinct(F.array(*_pieces(0, range(1))))).alias("piece"))
    # How far a piece moves depends on how many characters the longer name has more.
    moved = {0: range(-1, 2), 1: range(2), 2: range(3)}
    places = F.array_compact(F.array_distinct(F.array(*(piece for extra, shifts in moved.items() for piece in _pieces(extra, shifts)))))
    long = names.select(F.col("name").alias("other"), F.col("n").alias("other_n"), F.explode(places).alias("piece"))
    order = (F.length("name") < F.length("other")) | ((F.length("name") == F.length("other")) & (F.col("name") < F.col("other")))
    edits = F.levenshtein("name", "other", EDITS)
    pairs = short.join(long, "piece").where(order & (edits > 0)).select("name", "n", "other", "other_n", edits.alias("edits")).distinct()
    first = F.col("name") < F.col("other")
    return pairs.select(
        F.least("name", "other").alias("name_a"),
        F.greatest("name", "other").alias("name_b"),
        "edits",
        F.when(first, F.col("n")).otherwise(F.col("other_n")).alias("remittances_a"),
        F.when(first, F.col("other_n")).otherwise(F.col("n")).alias("remittances_b"),
    )
