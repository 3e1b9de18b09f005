"""Alerts for claims without payment information some time after billing.

Claims and remittances are read as two streams. Their rows meet in one
aggregation per claim id, which keeps the first billing day, the first remittance
day and whether a remittance without a readable day has come. What arrives first makes
no difference, within a stream or between them: a remittance in time that arrives
after the alert withdraws it. So the state has no watermark and holds one entry
per claim.

Every batch appends the claims it changed to a table under the target folder, in
the way of the remittance totals, so a stop and restart neither loses an alert
nor raises it twice.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimstar.functions import iso_timestamp
from claimstar.operators import latest_per_key
from claimstar.streaming.remittances import batch_markers, batch_writer, committed_changes

STATE_SCHEMA = "claimid bigint, billed_date date, first_remittance_date date, undated boolean"
TERM = 90


def _arrivals(spark: SparkSession, folder: str, pattern: str, max_files: int | None) -> DataFrame:
    """A stream of the rows of the Parquet files in a folder whose names match."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(folder)


def start_late_payment_alerts(
    spark: SparkSession,
    claims: tuple[str, str],
    remittances: tuple[str, str],
    target: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start watching claims and remittances, each given as a folder and a pattern of file names; results under ``target``.

    ``available_now`` processes what is there and stops; otherwise the query keeps
    running. Started again with the same target, it goes on where it stopped.
    """
    billed = _arrivals(spark, *claims, max_files_per_trigger).select(
        "claimid", F.col("billeddate").cast("date").alias("billed"), F.lit(None).cast("date").alias("received"), F.lit(False).alias("undated")
    )
    day = iso_timestamp("lastmodifieddate").cast("date")
    received = _arrivals(spark, *remittances, max_files_per_trigger).select(
        "claimid", F.lit(None).cast("date").alias("billed"), day.alias("received"), day.isNull().alias("undated")
    )
    known = billed.unionByName(received).where("claimid is not null").groupBy("claimid").agg(
        F.min("billed").alias("billed_date"), F.min("received").alias("first_remittance_date"), F.max("undated").alias("undated")
    )
    writer = (
        known.writeStream.outputMode("update")
        .option("checkpointLocation", f"{target}/_checkpoint")
        .foreachBatch(batch_writer(target))
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def late_payment_alerts(spark: SparkSession, target: str, closing: date, *, term: int = TERM) -> DataFrame:
    """The claims that are late on the ``closing`` day, by all rows that have arrived so far.

    A claim is due ``term`` days after it was first billed. It is late if that day is
    not after ``closing`` and no remittance came by then; one without a readable
    day counts as in time. Claims without a billing day are never late.
    """
    markers = batch_markers(spark, target)
    if markers is None:
        changes = spark.createDataFrame([], f"{STATE_SCHEMA}, batch_id bigint")
    else:
        changes = committed_changes(spark, target, markers, STATE_SCHEMA)
    due = F.date_add("billed_date", term)
    current = latest_per_key(changes, ["claimid"], [F.desc("batch_id")]).withColumn("due_date", due)
    in_time = F.col("undated") | F.coalesce(F.col("first_remittance_date") <= F.col("due_date"), F.lit(False))
    return current.where((F.col("due_date") <= F.lit(closing)) & ~in_time).select("claimid", "billed_date", "due_date", "first_remittance_date")
