"""Quality rules as a ledger of bits, and policies over it.

Every rule is evaluated once per document. The ledger keeps the measurements and
one bit for each rule that the document fails. A policy names the rules that
reject a document; applying another policy, or asking what a policy would keep
without one of its rules, reads only the bits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.llm.common import BLANKS, read_documents

SYMBOLS = r"[#*$%&|<>]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")

#: Rules by bit, lowest first; each is true for a document that fails it. New rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 5 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules, any of which rejects a document."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return bits(*self.rules)


def bits(*rules: str) -> int:
    """The bits of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(rule) for rule in set(rules))


BASE = ("few_words", "repeated_words")
PRODUCTION = Policy("production", 1, tuple(RULES))


def _covered(windows: Column) -> Column:
    """How many words lie in three-word windows that occur more than once, given the windows' hashes in order."""

    def repeated(ordered: Column) -> Column:
        def has_twin(x: Column, i: Column) -> Column:
            before, after = F.get(ordered, i - 1)["hash"], F.get(ordered, i + 1)["hash"]
            return F.coalesce(before == x["hash"], F.lit(False)) | F.coalesce(after == x["hash"], F.lit(False))

        return F.array_sort(F.transform(F.filter(ordered, has_twin), lambda x: x["at"]))

    def length(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    # A one-element array names an intermediate array, so that it isn't computed again for every element.
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    starts = F.transform(F.array(ordered), repeated)
    return F.transform(starts, length)[0]


def quality_ledger(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """``docs`` packed as ``doc``, with the measurements and ``failed``, the bits of the failed rules.

    A null text counts as one without words. Repeated rows are measured each by
    itself; other columns are carried along whatever they are called.
    """
    blanks = " \t\n\x0b\f\r"
    packed = docs.select(F.struct("*").alias("doc"))
    whole = F.coalesce(F.col("doc")[text].cast("string"), F.lit(""))
    split = packed.select(
        "doc",
        whole.alias("text"),
        F.array_remove(F.split(F.btrim(whole, F.lit(blanks)), f"{BLANKS}+"), "").alias("words"),
        F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(blanks)) != "").alias("lines"),
    )
    n = F.size("words")
    window = lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))
    windows = F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3), window)).otherwise(F.array().cast("array<bigint>"))
    hashed = split.select("*", windows.alias("windows"))
    unique = F.size(F.array_distinct("windows")) == F.size("windows")
    measures = F.struct(
        n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(unique, 0).otherwise(_covered(F.col("windows"))).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    )
    # Unpacked from an array, the measurements are computed once. As plain columns, a filter on them would be moved
    # below them, and would split the text again for every word that it looks at.
    measured = hashed.select("doc", F.inline(F.array(measures)))
    failed = sum((F.when(F.expr(rule), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())), F.lit(0))
    return measured.select("*", failed.cast("long").alias("failed"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row is kept under a policy."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that would be kept without it.

    Documents are first counted by their bits, so only as many rows as there are
    combinations of rules are compared. An empty ledger gives zeros.
    """
    patterns = ledger.groupBy("failed").agg(F.count("*").alias("n"))
    held = F.col("failed").bitwiseAND(F.lit(policy.mask))
    sums = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.coalesce(F.sum(F.when(held.bitwiseAND(F.lit(bits(rule))) != 0, F.col("n"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(held == bits(rule), F.col("n"))), F.lit(0)).alias("failed_alone"),
        )
        for rule in policy.rules
    ]
    return patterns.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))


def drop_low_quality(docs: DataFrame, policy: Policy = PRODUCTION, *, text: str = "text") -> DataFrame:
    """The documents that a policy keeps, columns unchanged; edge cases as in :func:`quality_ledger`."""
    return quality_ledger(docs, text=text).where(passes(policy)).select("doc.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of the production policy for every document."""
    return quality_ledger(read_documents(spark, tables_dir)).select(
        "doc.doc_id",
        *MEASURES[:5],
        (F.col("failed").bitwiseAND(F.lit(bits(*BASE))) != 0).alias("base_failed"),
        passes(PRODUCTION).alias("kept"),
        "failed",
        *MEASURES[5:],
    )
