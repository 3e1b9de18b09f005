"""What payers will probably pay for claims, learned from earlier claims and their payments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.operators import join_spread
from claimstar.plans.rollups import claim_remittances, latest_claim_version
from claimstar.sources import TableStore

# Paid claims that a provider needs for estimates of its own.
LEAST_CLAIMS = 100
# The largest share of a charge that is told from larger ones.
LARGEST_SHARE = 2


def payment_levels(claims: DataFrame, remittances: DataFrame, before: date) -> DataFrame:
    """The usual payments for claims billed before a day: per provider, and in the row without one over all claims.

    ``paid_share`` is the median share of the charge that was paid in total, and
    ``usual_paid`` the median amount, for claims whose charge is unknown. Providers
    with few paid claims have no row. Claims without any payment information, and
    those without a billing day, teach nothing.

    Shares are read to a thousandth and amounts to a hundredth of their size. Equal ones are
    counted first, so the medians of a provider with most of the claims are taken from a few thousand counts.
    """
    earlier = latest_claim_version(claims).where(F.col("billeddate") < F.lit(before)).select("claimid", "providerid", "totalcharges")
    settled = claim_remittances(remittances).where("total_paid_amount is not null")
    paid, charge = F.col("total_paid_amount").cast("double"), F.col("totalcharges").cast("double")
    share = F.when(charge > 0, F.round(F.least(F.greatest(paid / charge, F.lit(0.0)), F.lit(float(LARGEST_SHARE))), 3))
    amount = F.when(paid > 0, F.exp(F.round(F.ln(paid), 2))).otherwise(0.0)
    both = F.array(*(F.struct(F.lit(is_share).alias("_is_share"), value.alias("_value")) for is_share, value in ((True, share), (False, amount))))
    values = earlier.join(settled, "claimid").select("providerid", F.inline(both))
    counts = values.groupBy("providerid", "_is_share", "_value").agg(F.count(F.lit(1)).alias("_claims"))
    median = lambda of_kind: F.percentile(F.when(of_kind, F.col("_value")), F.lit(0.5), F.col("_claims"))
    levels = counts.rollup("providerid").agg(
        F.grouping_id().alias("_all"),
        median(F.col("_is_share")).alias("paid_share"),
        median(~F.col("_is_share")).alias("usual_paid"),
        F.sum(F.when(F.col("_is_share"), F.col("_claims"))).alias("num_claims"),
    )
    return levels.where((F.col("_all") == 1) | (F.col("providerid").isNotNull() & (F.col("num_claims") >= LEAST_CLAIMS))).drop("_all")


def write_payment_levels(spark: SparkSession, claims: DataFrame, remittances: DataFrame, target: str, before: date) -> DataFrame:
    """Store :func:`payment_levels` as a table under ``target``, in place of earlier ones, for claims billed later."""
    return TableStore(spark, target).replace(payment_levels(claims, remittances, before), "payment_levels")


def expected_payments(claims: DataFrame, levels: DataFrame, since: date) -> DataFrame:
    """The expected total payment for each claim billed on or after a day.

    It is the usual share of the claim's charge, or the usual amount if the charge is
    missing; those of its provider if known, else those of all claims. Charges below
    0 are expected to bring nothing, and so are all claims if nothing has been learned.
    """
    billed = latest_claim_version(claims).where(F.col("billeddate") >= F.lit(since)).select("claimid", "providerid", "totalcharges")
    overall = levels.where("providerid is null").first()
    share, amount = (F.coalesce(name, F.lit(overall and overall[name]), F.lit(0.0)) for name in ("paid_share", "usual_paid"))
    known = join_spread(billed, levels.where("providerid is not null"), "providerid")
    charge = F.greatest(F.col("totalcharges").cast("double"), F.lit(0.0))
    expected = F.when(F.col("totalcharges").isNull(), amount).otherwise(charge * share)
    return known.select("claimid", "totalcharges", expected.alias("expected_paid"))
