"""Exact deduplication with disk-backed streaming state.

Two texts are equal when nothing but blanks differs. A first pass reduces every
document to a slim arrival record: the SHA-256 digest of its text without
blanks, its id, its length and its address. The arrivals are a stream; a
stateful aggregation in RocksDB keeps one entry per digest for good, without a
watermark: the document that stays, its address and the number of copies. So a
copy is found however much later it arrives, and texts never enter the state.

Copies are then checked on their full bytes: the texts of all documents that
share a digest are read again through their addresses and compared. Should
digests ever meet for different texts, those documents are grouped by the text
itself.

The state lives in ``store``. With the same folder, a later call adds a further
delivery and judges it against everything seen before: a document that has been
kept stays the keeper of its text. A delivery counts once a record names it, and it has the
number of that record; arrivals without one are passed over. So a call that was
interrupted, or is repeated, changes nothing that has been counted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimstar.llm.common import ADDRESS, BLANKS, addressed, on_disk, read_documents, store_scratch, without_rows
from claimstar.sources.locations import scratch_path

ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Many small stores would otherwise reserve far more disk than they fill.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
DELIVERY_SCHEMA = "name string, number int, attempt string"


def _normal(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), f"{BLANKS}+", "")


def sha256_hex(text: Column) -> Column:
    """The digest that production runs use."""
    return F.sha2(text, 256)


def _best_first() -> Column:
    """Orders the copies of a text: earliest delivery first, then longest original, smallest id (missing ids last) and address."""
    return F.struct("delivery", (-F.col("chars")).alias("rank"), F.col("id").isNull().alias("no_id"), "id", *ADDRESS)


def _deliveries(spark: SparkSession, store: str) -> DataFrame:
    """The recorded deliveries, with their number and the folder of their arrivals."""
    try:
        return spark.read.schema(DELIVERY_SCHEMA).json(f"{store}/deliveries/*")
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return spark.createDataFrame([], DELIVERY_SCHEMA)
        raise


def _deliver(arrivals: DataFrame, store: str, name: str) -> DataFrame:
    """Write and record the arrivals of a delivery, unless they have been; return all recorded deliveries."""
    spark = arrivals.sparkSession
    known = _deliveries(spark, store)
    if known.where(F.col("name") == name).isEmpty():
        attempt = uuid.uuid4().hex
        number = known.count()
        arrivals.select("*", F.lit(attempt).alias("attempt"), F.lit(number).alias("delivery")).write.parquet(f"{store}/arrivals/{attempt}")
        record = spark.createDataFrame([(name, number, attempt)], DELIVERY_SCHEMA).coalesce(1)
        record.write.json(f"{store}/deliveries/{number:012d}-{attempt}")
    return _deliveries(spark, store)


def _keep_state(spark: SparkSession, arrivals: str, schema: T.StructType, deliveries: DataFrame, store: str) -> DataFrame:
    """Run the recorded arrivals not seen yet through the state; return the whole state, a row for each digest."""
    session = spark.newSession()
    for name, value in ROCKSDB.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    recorded = [row.attempt for row in deliveries.select("attempt").collect()]
    stream = session.readStream.schema(schema).parquet(f"{arrivals}/*").where(F.col("attempt").isin(recorded))
    groups = stream.groupBy("digest").agg(F.min(_best_first()).alias("keeper"), F.count("*").alias("copies"))
    query = (
        groups.writeStream.outputMode("update")
        .format("noop")
        .option("checkpointLocation", f"{store}/state")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    state = spark.read.format("statestore").load(f"{store}/state")
    return state.select(
        F.col("key.digest").alias("digest"),
        F.col("value.min").alias("keeper"),
        F.col("value.count").alias("group_size"),
    )


def _with_groups(arrivals: DataFrame, groups: DataFrame, on: list[str]) -> DataFrame:
    return arrivals.join(groups, on).select(
        "id",
        F.col("keeper.id").alias("keep_id"),
        "group_size",
        ((F.col("file") == F.col("keeper.file")) & (F.col("position") == F.col("keeper.position"))).alias("kept"),
        "digest",
        *ADDRESS,
    )


def exact_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    store: str | None = None,
    delivery: str | None = None,
    history: DataFrame | None = None,
    digest: Callable[[Column], Column] = sha256_hex,
) -> DataFrame:
    """Group ``docs`` by equal text; one row per document, repeated rows included.

    Returns ``id``, ``keep_id`` (the id of the group's document that stays),
    ``group_size``, ``kept``, ``digest`` and the row's address. The document with
    the longest original text stays, then the one with the smallest id.

    A null text counts as empty, and all empty or blank texts are equal. A null
    id counts as larger than any other. Of rows that are equal throughout, exactly
    one stays. An empty table gives an empty result. Other columns are ignored.

    ``store`` keeps the state between deliveries; pass the earlier deliveries as
    ``history``, whose texts are read to check copies. Then a text's first delivery decides which
    document stays, even if a longer copy comes later. Name each ``delivery``: one that
    has been added is not added again. Calls with the same store must not overlap.
    """
    spark = docs.sparkSession
    store = store or scratch_path(spark, "exact-duplicates")
    rows = addressed(on_disk(docs))
    arrivals = rows.select(
        digest(_normal(F.col("doc")[text])).alias("digest"),
        F.length(F.coalesce(F.col("doc")[text].cast("string"), F.lit(""))).alias("chars"),
        F.col("doc")[key].alias("id"),
        *ADDRESS,
    )
    name = delivery or uuid.uuid4().hex
    deliveries = _deliver(arrivals, store, name)
    schema = T.StructType([*arrivals.schema, T.StructField("attempt", T.StringType()), T.StructField("delivery", T.IntegerType())])
    groups = _keep_state(spark, f"{store}/arrivals", schema, deliveries, store)

    attempts = {row.name: row.attempt for row in deliveries.collect()}
    read = lambda *found: spark.read.schema(schema).parquet(*(f"{store}/arrivals/{attempt}" for attempt in found))
    seen, current = read(*attempts.values()), read(attempts[name])
    copies = seen.join(groups.where("group_size > 1").select("digest"), "digest")
    texts = rows.select(*ADDRESS, F.col("doc")[text].alias("text"))
    if history is not None:
        texts = texts.unionByName(addressed(on_disk(history)).select(*ADDRESS, F.col("doc")[text].alias("text")))
    compared = copies.join(texts, list(ADDRESS)).withColumn("text", _normal(F.col("text")))
    unequal = store_scratch(
        compared.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
        .where("low <> high").select("digest"),
        "unequal-digests",
    )
    if unequal.isEmpty():
        return _with_groups(current, groups, ["digest"])

    apart = compared.join(unequal, "digest")
    by_text = apart.groupBy("digest", "text").agg(F.min(_best_first()).alias("keeper"), F.count("*").alias("group_size"))
    alike = _with_groups(current.join(unequal, "digest", "left_anti"), groups, ["digest"])
    return alike.unionByName(
        _with_groups(apart.join(current.select(*ADDRESS), list(ADDRESS), "left_semi"), by_text, ["digest", "text"])
    )


def drop_exact_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged; edge cases as in :func:`exact_duplicates`."""
    docs = on_disk(docs)
    groups = exact_duplicates(docs, key=key, text=text)
    return without_rows(addressed(docs), groups.where("not kept"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of which: one row per document with the copy that stays."""
    found = exact_duplicates(read_documents(spark, tables_dir))
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )
