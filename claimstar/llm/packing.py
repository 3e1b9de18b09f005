"""Packing tokenised documents into training windows by Karmarkar-Karp differencing.

Documents are tokenised and closed with an end token. Whole windows are cut from
the front of long documents. The remainders of a block of documents are divided
over as many windows as their tokens need: multiway differencing keeps merging
the two most unbalanced partial divisions, the fullest window of one with the
emptiest of the other, until one division into nearly equal windows is left. The
few tokens by which a window then exceeds its capacity are cut off and fill the
windows that have room. So padding remains in about one window for each block.

Every task packs the documents it reads; nothing is shuffled.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimstar.llm.byte_pairs import byte_letters
from claimstar.llm.common import read_documents, tokenizer_file

#: Documents whose remainders are divided together.
BLOCK = 1024
#: How byte-level tokenizers split a text before they merge bytes. Blanks are taken 4096 at a time, as the search gives up on longer runs.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,4096}(?!\S)|\s+"


def byte_pair_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The encoder of a byte-level tokenizer file whose ids follow the order of its merges, as GPT-2's do."""
    content = json.loads(tokenizer_json)
    octet = {ord(letter): byte for byte, letter in enumerate(byte_letters())}
    special = {x["content"]: x["id"] for x in content["added_tokens"]}
    plain = {name: i for name, i in content["model"]["vocab"].items() if name not in special}
    ranks = {bytes(octet[ord(c)] for c in name): i for name, i in plain.items()}
    return tiktoken.Encoding("byte-pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(texts: Iterable[str], encoding: tiktoken.Encoding) -> list[bytes]:
    """The ids of each text as little-endian unsigned 32-bit integers; names of special tokens give their ids."""
    return [encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes() for text in texts]


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Divide ``sizes`` over nearly equal ``windows``; the window of each."""
    order = count()
    heap = []
    for item, size in enumerate(sizes):
        load = np.zeros(windows, dtype=np.int64)
        load[0] = size
        heap.append((-int(size), next(order), load, item))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, one, left = heapq.heappop(heap)
        _, _, other, right = heapq.heappop(heap)
        load = one + other[::-1]
        slots = np.argsort(-load, kind="stable")
        load = load[slots]
        heapq.heappush(heap, (-int(load[0] - load[-1]), next(order), load, (left, right, slots.astype(np.int32))))
    placed = np.zeros(len(sizes), dtype=np.int64)
    todo = [(heap[0][3], np.arange(windows))] if heap else []
    while todo:
        part, window_of = todo.pop()
        if isinstance(part, tuple):
            left, right, slots = part
            own = np.empty(windows, dtype=np.int64)
            own[slots] = window_of
            todo += [(left, own), (right, own[::-1])]
        else:
            placed[part] = window_of[0]
    return placed


Piece = tuple[int, int, int]


def fill(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Divide pieces (document, start, length) over windows of at most ``capacity`` tokens, cutting where needed."""
    total = sum(length for _, _, length in pieces)
    windows = max(1, -(-total // capacity))  # as many as the tokens need
    filled: list[list[Piece]] = [[] for _ in range(windows)]
    for piece, window in zip(pieces, difference(np.array([x[2] for x in pieces]), windows), strict=True):
        filled[window].append(piece)
    spare = []
    for window in filled:
        over = sum(length for _, _, length in window) - capacity
        while over > 0:
            document, start, length = window.pop()
            cut = min(over, length)
            if length > cut:
                window.append((document, start, length - cut))
            spare.append((document, start + length - cut, cut))
            over -= cut
    for window in filled:
        room = capacity - sum(length for _, _, length in window)
        while room > 0 and spare:
            document, start, length = spare.pop()
            cut = min(room, length)
            window.append((document, start, cut))
            if length > cut:
                spare.append((document, start + cut, length - cut))
            room -= cut
    return [window for window in filled if window]


def pack_documents(
    docs: DataFrame, tokenizer_json: str, *, key: str = "doc_id", text: str = "text", window: int = 1024, end: int = 0
) -> DataFrame:
    """Pack all documents into windows of at most ``window`` tokens; one row per piece of a document.

    Returns ``id``, ``start`` (tokens of the document before the piece),
    ``length``, ``tokens`` (little-endian unsigned 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (the piece's place in its window).
    ``tokenizer_json`` is the content of a byte-level tokenizer's file.

    A null or empty text has only its end token. Ids may be null or repeat; each
    row is a document of its own. An empty table gives no windows.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    schema = T.StructType(
        [rows.schema["id"], *(T.StructField(x, T.LongType()) for x in ("start", "length"))]
        + [T.StructField("tokens", T.BinaryType())]
        + [T.StructField(x, T.LongType()) for x in ("doc_tokens", "sequence_id", "offset")]
    )
    closing = np.array([end], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, number = byte_pair_encoding(tokenizer_json), count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                block = batch.slice(at, BLOCK)
                tokens = [x + closing for x in encode((x or "" for x in block["text"].to_pylist()), encoding)]
                windows, rest = [], []
                for document, ids in enumerate(tokens):
                    whole = len(ids) // 4 // window * window
                    windows += [[(document, start, window)] for start in range(0, whole, window)]
                    if left := len(ids) // 4 - whole:
                        rest.append((document, whole, left))
                if rest:
                    windows += fill(rest, window)
                placed = []
                for pieces in windows:
                    sequence, offset = next(number), 0
                    for document, start, length in pieces:
                        placed.append((document, start, length, sequence, offset))
                        offset += length
                document, start, length, sequence, offset = zip(*placed, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        block["id"].take(pa.array(document)),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array([tokens[d][4 * s : 4 * (s + n)] for d, s, n in zip(document, start, length, strict=True)], pa.binary()),
                        pa.array([len(tokens[d]) // 4 for d in document], pa.int64()),
                        pa.array(sequence, pa.int64()),
                        pa.array(offset, pa.int64()),
                    ],
                    names=schema.names,
                )

    return rows.mapInArrow(pack, schema)


def document_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in windows of 1024."""
    packed = pack_documents(read_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
    checksum = F.crc32("tokens").alias("ids_crc32")
    return packed.select(F.col("id").alias("doc_id"), "start", "length", checksum, "doc_tokens", "sequence_id", "offset")
