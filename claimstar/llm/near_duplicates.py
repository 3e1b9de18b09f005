"""SimHash near-duplicates, searched with vantage-point trees.

A document's fingerprint has 64 bits; each is the majority vote of that bit over
the hashes of all its word shingles. Documents are linked when their
fingerprints differ in few bits, and links connect them into groups.

The search splits the distinct fingerprints by their Hamming distance to vantage
points. Two fingerprints within ``max_distance`` bits differ in at most half as
many bits on one half of the fingerprint, so there is a tree for each half, and
a pair needs to be found in only one of them. In a tree, every level has one
vantage point and splits at the median distance. By the triangle inequality, the
distances of a pair to the vantage point differ by no more than the pair does.
So a fingerprint meets partners beyond the split only from a narrow band below
it, and only the band is also sent to the other side. What remains together in a
leaf is compared on all 64 bits, which makes the result exact.

Equal fingerprints are searched once. A leaf with more fingerprints than one
task should hold is compared block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.llm.common import ADDRESS, addressed, on_disk, read_documents, store_scratch, without_rows
from claimstar.operators import components

#: Fingerprints a leaf should hold, and the most that are compared at once.
LEAF, BLOCK = 2048, 8192
HALVES = (np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF00000000))
#: Hashes whose bits are counted at once, which bounds the memory for very long texts.
COUNTED = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text: lower-cased A-Z, words between blanks, shingles hashed with XXH64 (seed 42)."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = partial(xxhash.xxh64_intdigest, seed=42)
    hashes = np.fromiter(map(digest, map(b" ".join, runs)), dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), COUNTED):
        octets = hashes[at : at + COUNTED].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """One row per row of an on-disk table: ``id``, its address, and ``fingerprint`` as a long."""
    rows = addressed(docs).select(F.col("doc")[key].alias("id"), *ADDRESS, F.col("doc")[text].cast("string").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(x, shingle) for x in batch["text"].to_pylist()), np.uint64, batch.num_rows)
            kept = batch.drop_columns(["text"])
            yield kept.append_column("fingerprint", pa.array(values.view(np.int64)))

    return rows.mapInArrow(hashed, rows.drop("text").withColumn("fingerprint", F.lit(0).cast("long")).schema)


def vantage_points(levels: int) -> np.ndarray:
    """The vantage points of each tree: fixed pseudo-random fingerprints, the same in every run."""
    return np.random.default_rng(64).integers(0, 2**64, size=(len(HALVES), levels), dtype=np.uint64)


def _split_distances(values: DataFrame, points: np.ndarray) -> np.ndarray:
    """For each tree and level, the median distance of all fingerprints to the vantage point."""
    levels = points.shape[1]

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(HALVES), levels, 65), dtype=np.int64)
        for batch in batches:
            found = batch["fingerprint"].to_numpy().view(np.uint64)
            for tree, half in enumerate(HALVES):
                for level in range(levels):
                    far = np.bitwise_count((found ^ points[tree, level]) & half)
                    counts[tree, level] += np.bincount(far, minlength=65)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts.ravel()[cells])], ["cell", "n"])

    total = np.zeros((len(HALVES), levels, 65), dtype=np.int64)
    for cell, n in values.mapInArrow(histogram, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        total.ravel()[cell] = n
    return (2 * total.cumsum(axis=2) >= total.sum(axis=2, keepdims=True)).argmax(axis=2)


def leaves(found: np.ndarray, tree: int, points: np.ndarray, splits: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """The leaves of one tree that each fingerprint goes to, as (index into ``found``, leaf).

    Any two fingerprints that differ in at most ``reach`` bits on the tree's half
    share a leaf.
    """
    index, leaf = np.arange(len(found)), np.zeros(len(found), dtype=np.int64)
    for point, split in zip(points[tree], splits[tree], strict=True):
        far = np.bitwise_count((found[index] ^ point) & HALVES[tree]).astype(np.int64)
        beyond = far > split
        band = ~beyond & (far > split - reach)
        leaf = 2 * leaf + beyond
        index, leaf = np.concatenate([index, index[band]]), np.concatenate([leaf, leaf[band] + 1])
    return index, leaf


def linked(found: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Connect fingerprints within ``max_distance`` bits: each connected one, and the smallest of its group."""
    rest, nodes, roots = np.unique(found), [], []
    while len(rest):
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached.pop()) <= max_distance
            if near.any():
                reached.extend(rest[near])
                nodes.append(rest[near])
                roots.append(np.full(len(nodes[-1]), root))
                rest = rest[~near]
    none = np.empty(0, dtype=np.uint64)
    return np.concatenate([none, *nodes]), np.concatenate([none, *roots])


def fingerprint_links(values: DataFrame, max_distance: int, *, leaf: int = LEAF, block: int = BLOCK) -> DataFrame:
    """Links between the distinct fingerprints in ``values`` that connect all pairs within ``max_distance`` bits.

    Returns ``node`` and ``parent``. Not every close pair has a row of its own,
    but every one is connected through rows.
    """
    levels = max(0, math.ceil(math.log2(max(1, values.count()) / leaf)))
    points = vantage_points(levels)
    splits = _split_distances(values, points)
    reach = max_distance // len(HALVES)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch["fingerprint"].to_numpy().view(np.uint64)
            for tree in range(len(HALVES)):
                index, leaf_of = leaves(found, tree, points, splits, reach)
                columns = [np.full(len(index), tree), leaf_of, found[index].view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["tree", "leaf", "fingerprint"])

    placed = values.mapInArrow(spread, "tree long, leaf long, fingerprint long")
    sizes = placed.groupBy("tree", "leaf").agg(F.count("*").alias("n"))
    # A leaf of n rows has ceil(2n / block) parts, and each pair of parts is compared in a group of its own.
    parts = F.ceil(2 * F.col("n") / block)
    placed = placed.join(sizes.select("tree", "leaf", F.when(F.col("n") > block, parts).otherwise(1).alias("parts")), ["tree", "leaf"])
    own = F.pmod(F.xxhash64("fingerprint"), "parts")
    met = placed.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    met = met.select("tree", "leaf", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "fingerprint")

    def compare(table: pa.Table) -> pa.Table:
        node, parent = linked(table["fingerprint"].to_numpy().view(np.uint64), max_distance)
        return pa.table({"node": node.view(np.int64), "parent": parent.view(np.int64)})

    return met.groupBy("tree", "leaf", "a", "b").applyInArrow(compare, "node long, parent long")


def near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``max_distance`` bits.

    Returns one row per document: ``id``, ``fingerprint`` (a long),
    ``component_id`` (the smallest id in the group), ``kept`` (true for one
    document of the group, that with the smallest id) and the row's address.

    A text with fewer words than a shingle counts as one shingle. Null, empty and
    blank texts have fingerprint zero and are linked like any other. Null ids
    count as larger than any other; a group of null ids has a null
    ``component_id``. An empty table gives an empty result.
    """
    prints = store_scratch(fingerprints(on_disk(docs), key=key, text=text, shingle=shingle), "fingerprints")
    first = F.struct(F.col("id").isNull().alias("no_id"), "id", *ADDRESS)
    values = store_scratch(prints.groupBy("fingerprint").agg(F.min(first).alias("first")), "fingerprint-values")
    links = store_scratch(fingerprint_links(values.select("fingerprint"), max_distance), "fingerprint-links")
    roots = components(links).select(F.col("node").alias("fingerprint"), F.col("parent").alias("root"))
    rooted = values.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("keeper"))
    keepers = rooted.join(groups, "root").select("fingerprint", "keeper")
    return prints.join(keepers, "fingerprint").select(
        "id",
        "fingerprint",
        F.col("keeper.id").alias("component_id"),
        ((F.col("file") == F.col("keeper.file")) & (F.col("position") == F.col("keeper.position"))).alias("kept"),
        *ADDRESS,
    )


def drop_near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """``docs`` with one row of each group, columns unchanged; edge cases as in :func:`near_duplicates`."""
    docs = on_disk(docs)
    groups = near_duplicates(docs, key=key, text=text, shingle=shingle, max_distance=max_distance)
    return without_rows(addressed(docs), groups.where("not kept"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint in hexadecimal."""
    found = near_duplicates(read_documents(spark, tables_dir))
    shown = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select(F.col("id").alias("doc_id"), shown.alias("fingerprint"), "component_id")
