"""Groups of spellings: words one edit apart, found with asymmetric q-chunks.

Of two words that differ in one edit, the shorter one (either, at equal length) is
cut into two disjoint chunks, its halves. The edit touches one half at most, so
the other is found unchanged among the longer word's positional grams: the first
half in its own place, the second one moved by the difference in length, which is
zero or one. Grams in other places can't meet a chunk and are not made.

Many words share a half with very many others. Therefore what remains beside the
half is cut in two again: one of these parts is unchanged as well and is
compared together with the half. Only words that agree in both are verified, so
the number of comparisons stays far below that of the pairs that share a half.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstar.llm.common import store_scratch

#: Letters of words, in Latin scripts with accents.
LETTER = r"[A-Za-zÀ-ÿ]"
LEAST_LENGTH, LEAST_TIMES, FACTOR = 7, 2, 10


def document_words(docs: DataFrame, *, key: str = "doc_id", text: str = "text", least_length: int = LEAST_LENGTH) -> DataFrame:
    """Every occurrence of a word of at least ``least_length`` letters in whole texts, as ``id`` and ``word``.

    A word is a run of letters as long as possible, with A-Z in lower case. Null
    texts have none.
    """
    runs = F.regexp_extract_all(F.col(text).cast("string"), F.lit(f"{LETTER}{{{least_length},}}"), F.lit(0))
    found = docs.select(F.col(key).alias("id"), F.explode(runs).alias("word"))
    return found.withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _unchanged(words: DataFrame, longer: bool) -> DataFrame:
    """Each word with the four hashes of what an edit may have left of it: a half, and half of the rest.

    With ``longer``, the word is taken as one that has a letter more than its partner.
    """
    extra = int(longer)
    length = F.length("word") - extra
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    left = [
        F.xxhash64(F.lit(i), length, F.substr("word", F.lit(1), cuts[i]), F.substr("word", cuts[i + 1] + extra + 1)) for i in range(4)
    ]
    return words.select("word", "n", F.lit(longer).alias("longer"), F.explode(F.array(*left)).alias("unchanged"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words exactly one inserted, deleted or replaced code point apart, once each.

    ``words`` has distinct non-null words as ``word``, and their number ``n``. Returns ``word``,
    ``n``, ``near`` and ``near_n``.
    """
    partners = _unchanged(words, False).unionByName(_unchanged(words, True))
    partners = partners.withColumnsRenamed({"word": "near", "n": "near_n"})
    met = _unchanged(words, False).drop("longer").join(partners, "unchanged")
    apart = F.col("longer") | (F.col("word") < F.col("near"))
    return met.where(apart & (F.levenshtein("word", "near", 1) == 1)).select("word", "n", "near", "near_n").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word until one has none; each round doubles the steps taken."""
    roots = store_scratch(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        moved = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        roots = store_scratch(moved, "spelling-roots")


def group_spellings(
    words: DataFrame, *, word: str = "word", least_length: int = LEAST_LENGTH, least_times: int = LEAST_TIMES, factor: int = FACTOR
) -> DataFrame:
    """Group the words of a corpus with the frequent words that they are probably misspelt from.

    ``words`` has a row for each occurrence. Returns one row per distinct word of at
    least ``least_length`` code points and ``least_times`` occurrences ``n``: its
    ``form``, the most frequent word one edit away (of equally frequent ones the
    first by code point), if that is at least ``factor`` times as frequent;
    ``root``, the last word when forms are followed on; ``n_near``, the number of
    words one edit away; and ``form_n``, the form's frequency. A word without a
    form is its own root.

    Null and shorter words are left out; an empty table gives an empty result.
    Other columns are ignored. Words are counted before they are compared, so one with a
    large share of all occurrences costs no more than others.
    """
    if factor < 2:
        raise ValueError("a form must be more frequent than its misspellings")
    counted = words.select(F.col(word).cast("string").alias("word")).where(F.length("word") >= least_length).groupBy("word")
    known = store_scratch(counted.agg(F.count("*").alias("n")).where(F.col("n") >= least_times), "spellings")
    near = store_scratch(near_words(known), "near-words")
    both = near.unionByName(near.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    chosen = -F.col("best.rank") >= factor * F.col("n")
    judged = store_scratch(
        best.select("word", "n_near", F.when(chosen, F.col("best.near")).alias("form"), F.when(chosen, -F.col("best.rank")).alias("form_n")),
        "spelling-forms",
    )
    roots = _last_forms(judged.where("form is not null"))
    tables = (known, judged, roots)
    return reduce(lambda a, b: a.join(b, "word", "left"), tables).select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"
    )
