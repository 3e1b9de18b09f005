"""The structure and level of billed charges."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimstar.functions import lenient_number, trimmed
from claimstar.operators import join_spread, running
from claimstar.plans.dimensions import dim_facility
from claimstar.plans.rollups import latest_claim_version

# Width of the bands in which charges are counted first. A band has at most a hundred distinct amounts per unit.
BAND = 1000
# Share of the claims that must have a set of codes for it to be listed.
SUPPORT = Fraction(2, 100)


def revenue_code() -> Column:
    """The revenue code without blanks around it and with leading zeros to four characters; NULL if there is none."""
    code = F.nullif(trimmed("revenuecode"), F.lit(""))
    return F.when(F.length(code) < 4, F.lpad(code, 4, "0")).otherwise(code)


def charges_by_revenue_code(charges: DataFrame) -> DataFrame:
    """Lines, billed amount, median and 90th percentile of the charges of each revenue code.

    Codes are trimmed and filled with leading zeros to four characters; missing
    ones are 'unknown'. The percentiles are exact amounts from the table, never
    interpolated. Lines without an amount count as lines only.

    Equal charges are counted before the shuffle. Percentiles are found in two steps,
    first among bands of amounts and then within a band, so that not even a code
    with most of the lines has its distinct amounts sorted in one task.
    """
    code = F.coalesce(revenue_code(), F.lit("unknown"))
    amounts = charges.groupBy(code.alias("revenue_code"), "charges").agg(F.count(F.lit(1)).alias("_lines"))
    amounts = amounts.withColumn("_band", F.floor(F.col("charges") / BAND))

    bands = amounts.groupBy("revenue_code", "_band").agg(
        F.sum("_lines").alias("_band_lines"), F.sum(F.col("charges") * F.col("_lines")).alias("_band_charges")
    )
    totals = bands.groupBy("revenue_code").agg(
        F.sum("_band_lines").alias("num_lines"), F.sum("_band_charges").cast("decimal(28,2)").alias("total_charges")
    )
    per_code = Window.partitionBy("revenue_code")
    before = per_code.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bands.where(F.col("_band").isNotNull()).select(
        "revenue_code",
        "_band",
        F.coalesce(F.sum("_band_lines").over(before), F.lit(0)).alias("_below"),
        F.sum("_band_lines").over(per_code).alias("_all"),
    )
    up_to = F.col("_below") + F.sum("_lines").over(Window.partitionBy("revenue_code", "_band").orderBy("charges"))
    placed = amounts.join(ranked, ["revenue_code", "_band"]).select("revenue_code", "charges", "_all", up_to.alias("_up_to"))
    levels = placed.groupBy("revenue_code").agg(
        F.min(F.when(2 * F.col("_up_to") >= F.col("_all"), F.col("charges"))).alias("median_charge"),
        F.min(F.when(10 * F.col("_up_to") >= 9 * F.col("_all"), F.col("charges"))).alias("p90_charge"),
    )
    return totals.join(levels, "revenue_code", "left").select(
        "revenue_code", "num_lines", "total_charges", "median_charge", "p90_charge"
    )


def revenue_code_sets(charges: DataFrame, *, support: Fraction = SUPPORT) -> DataFrame:
    """Sets of two or more revenue codes that at least a share of the claims with a code have on their lines.

    Codes are made equal as in :func:`charges_by_revenue_code`; lines without a claim
    or a code don't count, repeated ones count once. Lines are reduced to a claim's distinct codes
    before any set is formed, and only sets whose parts are all frequent are ever counted.
    """
    lines = charges.select("claimid", revenue_code().alias("code")).where("claimid is not null and code is not null")
    claims = lines.distinct().groupBy("claimid").agg(F.collect_list("code").alias("codes"))
    total = claims.count()
    # The search takes the share as a floating-point number; the exact one is applied to its result.
    found = FPGrowth(itemsCol="codes", minSupport=float(support) * (1 - 1e-9)).fit(claims).freqItemsets
    often = found.where((F.size("items") > 1) & (support.denominator * F.col("freq") >= support.numerator * total))
    return often.select(
        F.array_join(F.array_sort("items"), ",").alias("revenue_codes"), F.size("items").alias("num_codes"), F.col("freq").alias("num_claims")
    )


def claims_against_peers(claims: DataFrame, facilities: DataFrame) -> DataFrame:
    """Each claim's charge beside those of all claims with the same kind of hospital and admission type.

    ``charge_rank`` is the share of the peers, the claim itself included, that were
    not charged more. The median is an amount from the table. Each claim counts as its
    latest version; claims without a charge are left out.

    There are few groups of peers, and each is large. So equal charges are counted first, and the
    counts are added up in bands of amounts, each by itself.
    """
    latest = latest_claim_version(claims).where("totalcharges is not null")
    kinds = dim_facility(facilities, unique=True).select(F.col("dim_facility_id").alias("providerid"), "hospitaltype")
    admission = F.coalesce(lenient_number("admissiontype"), F.lit(0).cast("decimal(38,0)"))
    billed = join_spread(latest.select("claimid", "providerid", admission.alias("admission_type"), "totalcharges"), kinds, "providerid")
    billed = billed.withColumn("hospitaltype", F.coalesce("hospitaltype", F.lit("unknown")))

    group = ["hospitaltype", "admission_type"]
    counts = billed.groupBy(*group, "totalcharges").agg(F.count(F.lit(1)).alias("_claims"))
    counts = counts.withColumn("_band", F.floor(F.col("totalcharges") / BAND))
    up_to = running(counts, group, "_band", ["totalcharges"], "_up_to", F.col("_claims"))
    peers = counts.groupBy(*group).agg(F.sum("_claims").alias("num_peers"))
    placed = up_to.join(peers, group)
    medians = placed.where("2 * _up_to >= num_peers").groupBy(*group).agg(F.min("totalcharges").alias("median_charge"))
    place = F.struct(*group, "totalcharges").alias("_place")
    levels = placed.join(medians, group).select(place, "num_peers", "median_charge", (F.col("_up_to") / F.col("num_peers")).alias("charge_rank"))
    return join_spread(billed.select("claimid", place), levels, "_place", "inner").select(
        "claimid", "_place.*", "num_peers", "median_charge", "charge_rank"
    )
