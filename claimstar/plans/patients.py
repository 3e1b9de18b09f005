"""People behind patient keys, and how they use care over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstar.operators import components, join_spread
from claimstar.plans.rollups import latest_claim_version
from claimstar.sources import TableStore

# Days between two claims' care that still belong to one episode.
GAP = 30
# Binary logarithm of the cells of a patient summary. 14 gives a standard error of 0.8 % and 16 kB a month.
PRECISION = 14


def patient_identities(claims: DataFrame) -> DataFrame:
    """Each patient key with ``person_id``, the smallest patient key of the same person.

    Providers give a person different patient keys, and the unique key connects
    them: keys seen with the same unique key are one person's, over any number of
    steps. Missing and empty keys connect nothing. The keys of a unique key are all
    linked to the smallest of them, not to each other.
    """
    keys = claims.select("patient_key", F.nullif("uniquepatient_key", F.lit("")).alias("unique_key"))
    keys = keys.where(F.col("patient_key") != "").distinct()
    seen = keys.where(F.col("unique_key").isNotNull())
    smallest = seen.groupBy("unique_key").agg(F.min("patient_key").alias("parent"))
    links = join_spread(seen, smallest, "unique_key", "inner").select(F.col("patient_key").alias("node"), "parent")
    people = components(links).select(F.col("node").alias("patient_key"), F.col("parent").alias("person_id"))
    patients = keys.select("patient_key").distinct().join(people, "patient_key", "left")
    return patients.select("patient_key", F.coalesce("person_id", "patient_key").alias("person_id"))


def care_episodes(claims: DataFrame, charges: DataFrame, *, gap: int = GAP) -> DataFrame:
    """Each patient's claims grouped into episodes of care, with first and last day, claims and charges.

    A claim's care runs from its first to its last day of service, or is its first
    billing day if no line names a day; claims with neither are left out, as are those
    without a patient. Care that overlaps, or begins at most ``gap`` days after
    earlier care ended, is one episode. Patient and charges are those of the latest
    version of a claim.

    A patient's claims are first put together by the day they begin, so even one with
    very many claims has no more rows than the calendar has days.
    """
    served = charges.where("claimid is not null and servicedate is not null").groupBy("claimid").agg(
        F.min("servicedate").alias("_start"), F.max("servicedate").alias("_end")
    )
    billed = claims.where("claimid is not null").groupBy("claimid").agg(F.min("billeddate").cast("date").alias("_billed"))
    latest = latest_claim_version(claims).where("patient_key <> ''").select("claimid", "patient_key", "totalcharges")
    care = latest.join(billed, "claimid").join(served, "claimid", "left")
    care = care.select("patient_key", "totalcharges", F.coalesce("_start", "_billed").alias("_start"), F.coalesce("_end", "_billed").alias("_end"))
    days = care.where("_start is not null").groupBy("patient_key", "_start").agg(
        F.max("_end").alias("_end"), F.count(F.lit(1)).alias("_claims"), F.sum("totalcharges").alias("_charges")
    )
    in_time = Window.partitionBy("patient_key").orderBy("_start")
    ended = F.max("_end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = days.withColumn("_new", F.coalesce((F.date_diff("_start", ended) > gap).cast("int"), F.lit(1)))
    return apart.withColumn("_episode", F.sum("_new").over(in_time)).groupBy("patient_key", "_episode").agg(
        F.min("_start").alias("start_date"),
        F.max("_end").alias("end_date"),
        F.sum("_claims").alias("num_claims"),
        F.sum("_charges").cast("decimal(28,2)").alias("total_charges"),
    ).drop("_episode")


def write_patient_summaries(spark: SparkSession, claims: DataFrame, target: str) -> DataFrame:
    """Store ``patients_by_month`` under ``target``: for each billing month a small summary of its patients.

    Rows without a patient or a billing date are left out. The summaries are
    HyperLogLog sketches, which can be merged; each has a fixed size, however many patients it stands for.
    """
    billed = claims.where("billeddate is not null and patient_key <> ''")
    months = billed.groupBy(F.trunc(F.col("billeddate").cast("date"), "month").alias("month"))
    return TableStore(spark, target).replace(months.agg(F.hll_sketch_agg("patient_key", PRECISION).alias("patients")), "patients_by_month")


def patients_by_any_period(summaries: DataFrame) -> DataFrame:
    """The estimated number of different patients in every span of months, from the stored summaries alone.

    A patient billed in several months of a span counts once. Each summary is added
    to those of the spans that end the month before. The windows run over months, whose number is bounded by
    the calendar.
    """
    earlier = summaries.withColumn("_firsts", F.collect_list("month").over(Window.orderBy("month")))
    earlier = earlier.select("month", "patients", F.explode("_firsts").alias("first_month"))
    span = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    merged = earlier.withColumn("_patients", F.hll_union_agg("patients").over(span))
    return merged.select(
        "first_month", F.col("month").alias("last_month"), F.hll_sketch_estimate("_patients").cast("double").alias("num_patients")
    )
