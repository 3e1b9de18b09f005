"""Language identification with error-correcting output codes.

Every language gets a codeword of bits, a row of a Hadamard matrix, so any two
codewords differ in half of the bits. For each bit a binary classifier over
character n-grams decides between the languages that have the bit set and the
others. A text takes the language whose codeword loses least against the
classifiers' margins, so single wrong bits are corrected. A text whose second-best
codeword comes close is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimstar.llm.common import read_documents

#: N-gram lengths, and the number of cells their hashes share.
NGRAMS, CELLS = (1, 2, 3), 1 << 16
#: About how many distinct texts of each language the classifiers learn from at most; which ones follows from their hash.
TRAINING_ROWS = 20_000
UNKNOWN = "und"
#: N-grams after which more of them hardly make a text's evidence stronger, as they depend on each other.
INDEPENDENT = 30.0
AMBIGUOUS = 0.8
#: Everything but letters and the marks on them. Number signs such as a half or a circled one are no letters.
_OTHER = regex.compile(r"(?:[^\p{L}\p{M}]|(?<![\p{L}\p{M}])\p{M})+")


def ngram_cells(text: str | None) -> np.ndarray:
    """The hashed character n-grams of a text: lower case, letters only, words set apart by single spaces."""
    plain = _OTHER.sub(" ", (text or "").lower()).strip()
    if not plain:
        return np.empty(0, dtype=np.int64)
    points = np.frombuffer(f" {plain} ".encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    cells, rolled = [], np.zeros(len(points), dtype=np.uint64)
    for n in range(1, max(NGRAMS) + 1):
        rolled = rolled[: len(points) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + points[n - 1 :] + np.uint64(n)
        if n in NGRAMS:
            cells.append(((rolled * np.uint64(0xFF51AFD7ED558CCD)) >> np.uint64(48)).astype(np.int64))
    return np.concatenate(cells)


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language; any two differ in half of the places."""
    matrix = np.ones((1, 1), dtype=np.int8)
    while len(matrix) < max(8, languages + 1):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[1 : languages + 1, 1:]  # the first row and column are constant


@dataclass
class LanguageModel:
    """``weights`` holds, for each n-gram cell and bit, the log-odds that the bit is set."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether another language comes close."""
        cells = ngram_cells(text)
        if not len(cells) or not self.languages:
            return UNKNOWN, 0.0, True
        evidence = np.bincount(cells, minlength=CELLS)
        hit = np.flatnonzero(evidence)
        margin = evidence[hit] @ self.weights[hit] / len(cells)
        margin = margin * (len(cells) * INDEPENDENT / (len(cells) + INDEPENDENT)) + self.bias
        codes = codewords(len(self.languages))
        # Each bit weighs as much as its classifier is sure of it.
        weight = np.abs(margin) / max(np.abs(margin).sum(), 1e-9)
        losses = (weight * np.logaddexp(0, -codes * margin)).sum(axis=1)
        chances = np.exp(losses.min() - losses)
        chances /= chances.sum()
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] < AMBIGUOUS)


def train(labelled: DataFrame, *, text: str = "text", lang: str = "lang", rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit the bit classifiers on the distinct labelled texts, of each language about ``rows`` at most.

    Languages with fewer texts give all of them, so rare ones are learned from
    tables of any size. Rows without text or label don't count. The sample is the same in every run. The driver receives one count for each
    language and n-gram cell.
    """
    given = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text")).dropna()
    shares = given.groupBy("lang").agg((F.lit(rows) / F.approx_count_distinct("text", 0.02)).alias("share"))
    place = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    # There is one share for each language.
    sample = given.join(F.broadcast(shares), "lang").where(place < F.col("share")).select("lang", "text").distinct()

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                own = counts.setdefault(name, np.zeros(CELLS + 1, dtype=np.int64))
                own[:CELLS] += np.bincount(ngram_cells(value), minlength=CELLS)
                own[CELLS] += 1  # the number of documents
        for name, own in counts.items():
            cells = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(cells)), pa.array(cells), pa.array(own[cells])], ["lang", "cell", "n"])

    found = sample.mapInArrow(tally, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    names = np.array(found["lang"].to_pylist(), dtype=object)
    languages = sorted(set(names))
    counts = np.zeros((len(languages), CELLS + 1))
    np.add.at(counts, (np.searchsorted(languages, names) if languages else [], found["cell"].to_numpy()), found["n"].to_numpy())
    grams, documents = counts[:, :CELLS] + 0.1, counts[:, CELLS] + 1.0
    rates = grams / grams.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    set_, unset = (codes > 0).astype(float), (codes < 0).astype(float)
    share_of = lambda side: (rates * (documents[:, None])).T @ side / np.maximum(documents @ side, 1e-9) + 1e-9
    weights = np.log(share_of(set_)) - np.log(share_of(unset))
    bias = np.log((documents @ set_ + 1) / (documents @ unset + 1))
    return LanguageModel(languages, weights.astype(np.float32), bias)


def identify_languages(docs: DataFrame, model: LanguageModel, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, ``language``, ``score`` and ``ambiguous``.

    A null text, or one without a letter, is ``und`` with score 0, as is every text
    if nothing was learned. Ids may be null or repeat; other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    schema = T.StructType(
        [
            rows.schema["id"],
            T.StructField("language", T.StringType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("ambiguous", T.BooleanType()),
        ]
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(x) for x in batch["text"].to_pylist()]
            columns = [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], names=schema.names)

    return rows.mapInArrow(predict, schema)


def held_out(key: Column) -> Column:
    """The quarter of the documents that the classifiers never learn from, chosen by id."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labels of three quarters of them."""
    docs = read_documents(spark, tables_dir)
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), F.col("language").alias("lang_pred"), "score", "ambiguous"
    )
