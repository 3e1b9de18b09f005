"""Per-claim remittance totals kept current while remittances keep arriving.

A Structured Streaming aggregation keeps, per claim id, the paid and adjusted
totals and the ordering struct that picks the latest remittance, in the state
store. There is deliberately no watermark: a remittance that arrives years
after billing still changes its claim, so state holds one entry per claim (use
the RocksDB state store provider for large claim volumes).

Each micro-batch emits the claims it changed (``update`` mode). The sink
appends them, tagged with the batch id and a fresh attempt id, to
``<target>/changes`` and then writes a batch marker to ``<target>/_batches``.
A batch that is replayed after a restart is written again under a new attempt;
readers take exactly one committed attempt per batch and, per claim, the row of
the newest batch. So a stop and restart neither loses nor double-counts rows,
and nothing that was written is ever deleted or rewritten.

:func:`compact_remittance_totals` writes the current totals as a base snapshot
covering every committed batch so far; readers then start from the newest base
and apply only later batches, so read cost stays bounded as batches pile up.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimstar.operators import latest_per_key
from claimstar.plans.rollups import claim_remittances

MARKER_SCHEMA = "batch_id bigint, attempt string"
BASE_SCHEMA = "batch_id bigint, path string"
RESULT_SCHEMA = (
    "claimid bigint, eobpayerid string, total_paid_amount decimal(28,2), total_adjustment_amount decimal(28,2)"
)
RESULT_COLUMNS = ("claimid", "eobpayerid", "total_paid_amount", "total_adjustment_amount")


def batch_writer(target: str):
    """The ``foreachBatch`` sink: append a batch's changed claims, then its marker."""

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("attempt", F.lit(attempt))
        tagged.write.mode("append").partitionBy("batch_id").parquet(f"{target}/changes")
        marker = batch.sparkSession.createDataFrame([(batch_id, attempt)], MARKER_SCHEMA).coalesce(1)
        marker.write.json(f"{target}/_batches/{batch_id:012d}-{attempt}")

    return write


def start_remittance_totals(
    spark: SparkSession,
    folder: str,
    target: str,
    *,
    file_pattern: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream over the Parquet remittance files in ``folder``; results under ``target``.

    Files whose names match ``file_pattern`` are read as they arrive; the schema
    comes from the files already present. ``available_now`` processes what is
    there and stops; otherwise the query keeps running.
    """
    schema = spark.read.option("pathGlobFilter", file_pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(folder)
    writer = (
        claim_remittances(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{target}/_checkpoint")
        .foreachBatch(batch_writer(target))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _read_or_none(read):
    try:
        return read()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _newest_base(spark: SparkSession, target: str):
    bases = _read_or_none(lambda: spark.read.schema(BASE_SCHEMA).json(f"{target}/_bases/*"))
    if bases is None:
        return None
    return bases.orderBy(F.desc("batch_id"), F.asc("path")).first()


def batch_markers(spark: SparkSession, target: str) -> DataFrame | None:
    """The attempts of every batch that were written whole, or None before the first one."""
    return _read_or_none(lambda: spark.read.schema(MARKER_SCHEMA).json(f"{target}/_batches/*"))


def committed_changes(spark: SparkSession, target: str, markers: DataFrame, schema: str) -> DataFrame:
    """The rows of one written attempt of each batch in ``markers``, with their ``batch_id``."""
    changes = spark.read.schema(f"{schema}, attempt string, batch_id bigint").parquet(f"{target}/changes")
    chosen = markers.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return changes.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")


def current_remittance_totals(spark: SparkSession, target: str) -> DataFrame:
    """Per claim, the totals of the newest committed batch that changed it (or of the newest base)."""
    base = _newest_base(spark, target)
    markers = batch_markers(spark, target)
    parts = []
    if base is not None:
        base_rows = spark.read.schema(RESULT_SCHEMA).parquet(base.path)
        parts.append(base_rows.withColumn("batch_id", F.lit(base.batch_id).cast("long")))
    if markers is not None:
        if base is not None:
            markers = markers.where(F.col("batch_id") > base.batch_id)
        parts.append(committed_changes(spark, target, markers, RESULT_SCHEMA).select(*RESULT_COLUMNS, "batch_id"))
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    current = latest_per_key(rows, ["claimid"], [F.desc("batch_id")])
    return current.select(*RESULT_COLUMNS)


def compact_remittance_totals(spark: SparkSession, target: str) -> int | None:
    """Write the current totals as a base covering every committed batch; returns that batch id."""
    markers = batch_markers(spark, target)
    if markers is None:
        return None
    upto = markers.agg(F.max("batch_id")).first()[0]
    current = current_remittance_totals(spark, target)
    stamp = f"{upto:012d}-{uuid.uuid4().hex}"
    path = f"{target}/bases/{stamp}"
    current.write.parquet(path)
    spark.createDataFrame([(upto, path)], BASE_SCHEMA).coalesce(1).write.json(f"{target}/_bases/{stamp}")
    return upto
