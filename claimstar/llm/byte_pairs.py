"""Byte-pair encoding and decoding in batched merge rounds.

Words that a task hasn't met before are encoded together. Their symbols lie in one
flat array. A round looks up all neighbouring pairs at once, by binary search in
the sorted keys of the merge table, and merges in every word the pair of lowest
rank wherever it occurs. Rounds end when no word has a pair left to merge.

The tokenizer's file gives the vocabulary, the merges and the special tokens. The
texts are prepared as such a file with word ends prescribes: NFC form, lower case,
white space dropped, and words split into letters, single digits and the rest.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimstar.llm.common import read_documents, tokenizer_file

WORD_END = "</w>"
REMEMBERED = 300_000
#: str.split() takes these control characters for white space, which tokenizers don't.
_SEPARATORS, _SPACE = regex.compile(r"[\x1c-\x1f]"), regex.compile(r"[\s--[\x1c-\x1f]]+", regex.V1)
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|(?:[^\s\p{L}\p{N}]|[\x1c-\x1f])+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else one from U+0100 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in prints else next(others)) for b in range(256)]


class BytePairs:
    """Encodes and decodes with the tables of one tokenizer file."""

    def __init__(self, tokenizer_json: str):
        content = json.loads(tokenizer_json)
        vocabulary = content["model"]["vocab"]
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        self.names = {i: name for name, i in (vocabulary | self.special).items()}
        self.size = np.int64(max(self.names) + 1)
        letters = byte_letters()
        self.inner = np.array([vocabulary.get(c, -1) for c in letters], dtype=np.int64)
        self.final = np.array([vocabulary.get(c + WORD_END, -1) for c in letters], dtype=np.int64)
        merges = [x if isinstance(x, list) else x.split(" ") for x in content["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)[order]
        self.split = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.known: dict[str, tuple[bytes, str]] = {}

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, list[int]]:
        """The ids of all pieces in a row, merged together round by round, and where each piece begins and ends."""
        lengths = np.array([len(x) for x in pieces], dtype=np.int64)
        octets = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        ends = lengths.cumsum()
        symbols, word = self.inner[octets], np.repeat(np.arange(len(pieces)), lengths)
        symbols[ends - 1] = self.final[octets[ends - 1]]
        done_symbols, done_words = [], []
        while len(symbols) > 1:
            key = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            fits = (self.keys[at] == key) & (word[:-1] == word[1:])
            rank = np.where(fits, self.ranks[at], len(self.keys))
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.minimum.reduceat(np.r_[rank, len(self.keys)], starts)
            of_word = np.repeat(lowest, np.diff(np.r_[starts, len(symbols)]))
            # Words without a pair are finished and leave the array.
            open_ = of_word < len(self.keys)
            merges = np.flatnonzero(fits & (rank == of_word[:-1]))
            if not len(merges):
                break
            # Of overlapping pairs, as in "aaa", every second merges, from the left.
            run = np.r_[True, np.diff(merges) > 1]
            first = merges[np.maximum.accumulate(np.where(run, np.arange(len(merges)), 0))]
            merges = merges[(merges - first) % 2 == 0]
            symbols[merges] = self.merged[at[merges]]
            open_[merges + 1] = True
            stays = np.ones(len(symbols), dtype=bool)
            stays[merges + 1] = False
            finished = stays & ~open_
            done_symbols.append(symbols[finished])
            done_words.append(word[finished])
            symbols, word = symbols[stays & open_], word[stays & open_]
        symbols, word = np.concatenate([*done_symbols, symbols]), np.concatenate([*done_words, word])
        order = np.argsort(word, kind="stable")
        order = order[symbols[order] >= 0]  # bytes that the vocabulary lacks are dropped
        return symbols[order], np.searchsorted(word[order], np.arange(len(pieces) + 1)).tolist()

    def _learn(self, words: list[str]) -> None:
        """Encode words between white space and remember their ids and the names of these."""
        pieces = [_PIECES.findall(word) for word in words]
        distinct = list({x for own in pieces for x in own})
        found: dict[str, tuple[bytes, str]] = {}
        if distinct:
            ids, bounds = self.merge([x.encode() for x in distinct])
            octets, names = ids.astype("<u4").tobytes(), list(map(self.names.__getitem__, ids.tolist()))
            for piece, start, end in zip(distinct, bounds, bounds[1:]):
                found[piece] = octets[4 * start : 4 * end], " ".join(names[start:end])
        for word, own in zip(words, pieces, strict=True):
            if len(own) == 1:
                self.known[word] = found[own[0]]
            else:
                parts = [found[x] for x in own]
                self.known[word] = b"".join([x[0] for x in parts]), " ".join([x[1] for x in parts if x[1]])

    def _words(self, text: str) -> list[str]:
        # Each capital sigma becomes a plain one; lower() would tell the last one in a word apart.
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        return _SPACE.split(text) if _SEPARATORS.search(text) else text.split()

    def __call__(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """For each text its ids, as little-endian unsigned 32-bit integers, and the text that they decode to."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for name, i in self.special.items():
            self.known[name] = np.array([i], dtype="<u4").tobytes(), name
        split = []
        for text in texts:
            words, at = [], 0
            for found in self.split.finditer(text) if self.split else ():
                words += [*self._words(text[at : found.start()]), found[0]]
                at = found.end()
            split.append(words + self._words(text[at:]) if at else self._words(text))
        unseen = {word for words in split for word in words}.difference(self.known)
        self._learn(list(unseen))
        encoded = []
        for words in split:
            found = [self.known[word] for word in words]
            encoded.append((b"".join([x[0] for x in found]), " ".join([x[1] for x in found if x[1]])))
        return encoded

    def decode(self, ids: bytes) -> str:
        """The names of the ids, set apart by spaces; word ends stay visible."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode_documents(docs: DataFrame, tokenizer_json: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, ``tokens`` (little-endian unsigned 32-bit ids) and the ``decoded`` text.

    A null or empty text has no tokens and decodes to the empty text. Special
    tokens in a text are recognised. Ids may be null or repeat; other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("tokens", T.BinaryType()), T.StructField("decoded", T.StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(tokenizer_json)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                tokens, decoded = zip(*pairs([x or "" for x in part["text"].to_pylist()]), strict=True)
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(tokens, pa.binary()), pa.array(decoded, pa.string())], names=schema.names)

    return rows.mapInArrow(encode, schema)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens and digests of ids and decoded text for every document."""
    found = encode_documents(read_documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))
    return found.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2(F.col("tokens"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
