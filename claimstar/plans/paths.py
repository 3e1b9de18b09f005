"""The ways that claims take from care to payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimstar.functions import iso_timestamp
from claimstar.plans.settlement import DENIED, REVERSED

# Steps of a claim, in the order they are named in if they fall on one day.
STEPS = ("service", "billing", "payment", "denial", "reversal")


def claim_process_paths(claims: DataFrame, charges: DataFrame, remittances: DataFrame) -> DataFrame:
    """How many claims take which steps in which order, and the median of the days from first to last.

    Each step counts on the first day it is known to have happened; steps without a
    readable day are missing, and a claim without any has the empty path. A payment
    is a remittance above 0 that is neither a denial nor a reversal. Every table is reduced
    to a row per claim before they are joined, and the median is taken over counts per number of days.
    """
    day, status = iso_timestamp("lastmodifieddate").cast("date"), F.coalesce("claimstatuscode", F.lit(""))
    billed = claims.where("claimid is not null").groupBy("claimid").agg(F.min("billeddate").cast("date").alias("billing"))
    served = charges.groupBy("claimid").agg(F.min("servicedate").alias("service"))
    settled = remittances.groupBy("claimid").agg(
        F.min(F.when(~status.isin(DENIED, REVERSED) & (F.col("paidamount") > 0), day)).alias("payment"),
        F.min(F.when(status == DENIED, day)).alias("denial"),
        F.min(F.when(status == REVERSED, day)).alias("reversal"),
    )
    known = billed.join(served, "claimid", "left").join(settled, "claimid", "left")
    steps = F.array(*(F.struct(F.col(step).alias("day"), F.lit(i).alias("order"), F.lit(step).alias("step")) for i, step in enumerate(STEPS)))
    taken = known.select(F.sort_array(F.filter(steps, lambda s: s["day"].isNotNull())).alias("steps"))
    days = F.date_diff(F.get("steps", F.size("steps") - 1)["day"], F.get("steps", F.lit(0))["day"])
    counts = taken.groupBy(F.array_join("steps.step", " > ").alias("path"), days.alias("_days")).agg(F.count(F.lit(1)).alias("_claims"))
    of_path = Window.partitionBy("path")
    placed = counts.select(
        "path", "_days", F.sum("_claims").over(of_path.orderBy("_days")).alias("_up_to"), F.sum("_claims").over(of_path).alias("num_claims")
    )
    return placed.groupBy("path", "num_claims").agg(F.min(F.when(2 * F.col("_up_to") >= F.col("num_claims"), F.col("_days"))).alias("median_days"))
