"""How payers settle claims: denials and reversals, what is still open, and when information and money arrive.

These reports read the remittances themselves, not the star, because the star's
paid totals net out reversals and keep only the payer of the latest remittance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimstar.functions import count_where, iso_timestamp
from claimstar.operators import running
from claimstar.plans.dimensions import dim_payer
from claimstar.plans.rollups import latest_claim_version

# Claim status codes of a remittance.
DENIED, REVERSED = "4", "22"

# Upper end in days of each bucket of lags, in order; longer lags are "over" the last.
LAG_BUCKETS = {-1: "before billing", 30: "0-30", 60: "31-60", 90: "61-90", 180: "91-180", 365: "181-365"}


def denial_and_reversal_counts(remittances: DataFrame) -> DataFrame:
    """Remittances, denials and reversals per payer id, with the amount that was reversed.

    Every remittance counts for the payer it names, repeated rows included; those
    without a payer form one group without a name. The status code alone decides,
    whatever the amounts. The amount is 0 where nothing was reversed.
    """
    denied, reversal = F.col("claimstatuscode") == DENIED, F.col("claimstatuscode") == REVERSED
    counts = remittances.groupBy("eobpayerid").agg(
        F.count(F.lit(1)).alias("num_remittances"),
        count_where(denied).alias("num_denied"),
        count_where(reversal).alias("num_reversed"),
        F.coalesce(F.sum(F.when(reversal, F.col("paidamount"))), F.lit(0)).cast("decimal(28,2)").alias("reversed_amount"),
    )
    names = dim_payer(remittances).withColumnRenamed("dim_payer_id", "eobpayerid")
    return counts.join(names, "eobpayerid", "left").select(
        "eobpayerid", "payer_name", "num_remittances", "num_denied", "num_reversed", "reversed_amount"
    )


def _first_billed(claims: DataFrame) -> DataFrame:
    """Per claim id its earliest billing time, NULL if it has none."""
    return claims.where(F.col("claimid").isNotNull()).groupBy("claimid").agg(F.min("billeddate").alias("_billed"))


def _bucket(days: Column) -> Column:
    """The name of the bucket that a number of days falls into."""
    bucket = F.when(days.isNull(), "unknown")
    for longest, name in LAG_BUCKETS.items():
        bucket = bucket.when(days <= longest, name)
    return bucket.otherwise(f"over {max(LAG_BUCKETS)}")


def remittance_lag(claims: DataFrame, remittances: DataFrame) -> DataFrame:
    """Claims by the calendar days from their first billing to their latest remittance.

    Counts each claim id that has both a claim and a remittance once. Times that
    don't read are ignored; a claim left without either day is 'unknown'. Both
    tables are reduced to a row per claim before they are joined.
    """
    billed = _first_billed(claims)
    settled = remittances.groupBy("claimid").agg(F.max(iso_timestamp("lastmodifieddate")).alias("_settled"))
    lag = F.date_diff(F.col("_settled").cast("date"), F.col("_billed").cast("date"))
    return billed.join(settled, "claimid").groupBy(_bucket(lag).alias("lag_bucket")).agg(F.count(F.lit(1)).alias("num_claims"))


def open_balances(claims: DataFrame, remittances: DataFrame) -> DataFrame:
    """Claims whose latest billed amount differs from what was paid and adjusted, with the difference.

    A positive ``balance`` is still open, a negative one overpaid. It is NULL, and the
    claim is listed, where the billed amount is missing. Every remittance of a
    claim counts, reversals and repeated rows included; both tables are reduced to
    a row per claim before they are joined.
    """
    billed = latest_claim_version(claims).select("claimid", "totalcharges")
    settled = remittances.groupBy("claimid").agg(
        F.sum("paidamount").alias("_paid"), F.sum("totaladjustmentamount").alias("_adjusted")
    )
    paid, adjusted = (F.coalesce(c, F.lit(0)).cast("decimal(28,2)") for c in ("_paid", "_adjusted"))
    balances = billed.join(settled, "claimid", "left").select(
        "claimid", "totalcharges", paid.alias("total_paid"), adjusted.alias("total_adjusted")
    )
    balance = F.col("totalcharges") - F.col("total_paid") - F.col("total_adjusted")
    return balances.withColumn("balance", balance.cast("decimal(30,2)")).where("balance IS NULL OR balance <> 0")


def _quarter_number(time: Column) -> Column:
    """Calendar quarters since the year 0, so that differences count quarters."""
    return 4 * F.year(time) + F.quarter(time) - 1


def payment_run_off(claims: DataFrame, remittances: DataFrame) -> DataFrame:
    """Money paid for the claims of each billing quarter, by the quarters from billing to remittance.

    ``cumulative_paid`` adds up what had been paid by then. Claims count in the
    quarter they were first billed in. Remittances without a readable time, and
    those of claims that are unknown or have no billing date, are left out.
    Remittances are summed per claim and quarter before they meet the claims.
    """
    received = remittances.withColumn("_received", _quarter_number(iso_timestamp("lastmodifieddate")))
    received = received.where(F.col("_received").isNotNull()).groupBy("claimid", "_received").agg(F.sum("paidamount").alias("_paid"))
    billed = _first_billed(claims).where(F.col("_billed").isNotNull()).select("claimid", _quarter_number(F.col("_billed")).alias("_quarter"))
    later = F.col("_received") - F.col("_quarter")
    paid = received.join(billed, "claimid").groupBy("_quarter", later.alias("quarters_later")).agg(
        F.sum("_paid").cast("decimal(28,2)").alias("paid")
    )
    so_far = Window.partitionBy("_quarter").orderBy("quarters_later")
    return paid.select(
        F.floor(F.col("_quarter") / 4).cast("int").alias("billed_year"),
        (F.pmod("_quarter", F.lit(4)) + 1).cast("int").alias("billed_quarter"),
        F.col("quarters_later").cast("int").alias("quarters_later"),
        "paid",
        F.sum("paid").over(so_far).cast("decimal(38,2)").alias("cumulative_paid"),
    )


def reversal_matches(remittances: DataFrame) -> DataFrame:
    """For each reversal the payment it takes back, if one is left.

    Reversals are taken in order of time, and each takes back the latest payment to
    the same claim and payer that came before it and still stands; at equal times
    smaller amounts are reversed first and larger payments taken first. Reversals and payments
    without a readable time match nothing. Repeated rows count once.

    So payments and reversals pair up like brackets. The number of payments that
    stand tells at which level a payment is put down, and a reversal takes one from the top
    level. At each level payments and reversals take turns, so the first payment
    belongs to the first reversal there, and so on.
    """
    rows = remittances.where(F.col("claimid").isNotNull()).distinct()
    reversal = F.coalesce(F.col("claimstatuscode") == REVERSED, F.lit(False))
    rows = rows.withColumns({"_time": iso_timestamp("lastmodifieddate"), "_reversal": reversal}).where("_reversal or paidamount > 0")
    event = F.struct("_time", "_reversal", F.col("paidamount").isNull().alias("_no_amount"), "paidamount", *remittances.columns)
    events = rows.where(F.col("_time").isNotNull()).select(
        "claimid",
        F.coalesce(F.concat(F.lit("="), "eobpayerid"), F.lit("")).alias("_payer"),
        (12 * F.year("_time") + F.month("_time")).alias("_month"),
        "_reversal",
        F.struct("_time", F.col("paidamount").alias("_amount"), "eobpayerid").alias("_row"),
        event.alias("_order"),
    )
    group, step = ["claimid", "_payer"], F.when(F.col("_reversal"), -1).otherwise(1)
    in_time = {"part": "_month", "order": ["_order"]}
    standing = running(events, group, name="_sum", value=step, **in_time)
    # Reversals that find no payment lower the ground on which later payments are put down.
    grounded = running(standing, group, name="_ground", value=F.col("_sum") - step, how="min", **in_time)
    levels = grounded.withColumn("_level", F.greatest(F.col("_sum"), F.col("_sum") - step) - F.col("_ground"))
    turns = running(levels.where("_level > 0"), [*group, "_level"], name="_turn", value=F.when(F.col("_reversal"), 0).otherwise(1), **in_time)
    pairs = turns.groupBy(*group, "_level", "_turn").agg(
        F.max(F.when(F.col("_reversal"), F.col("_row"))).alias("_row"), F.max(F.when(~F.col("_reversal"), F.col("_row"))).alias("_payment")
    )
    unreadable = rows.where("_reversal and _time is null").select(
        "claimid", F.struct("_time", F.col("paidamount").alias("_amount"), "eobpayerid").alias("_row")
    )
    found = pairs.where(F.col("_row").isNotNull()).select("claimid", "_row", "_payment")
    found = found.unionByName(levels.where("_level = 0").select("claimid", "_row"), True).unionByName(unreadable, True)
    return found.select(
        "claimid",
        "_row.eobpayerid",
        F.col("_row._time").alias("reversal_time"),
        F.col("_row._amount").alias("reversed_amount"),
        F.col("_payment._time").alias("payment_time"),
        F.col("_payment._amount").alias("payment_amount"),
    )


def receivables_by_month_end(claims: DataFrame, remittances: DataFrame) -> DataFrame:
    """What was open and overpaid at every month end, by the days since billing.

    A claim's balance at a month end is its latest billed amount without what had been paid and
    adjusted by then; remittances without a readable time count from billing on.
    Claims without an amount or a billing date are left out. Months in which no such claim was
    billed and no remittance of one arrived have no month end here.

    A balance changes in few months, but counts in all that follow. So only the changes
    of each claim are computed. They are added up per billing day, and carried forward from month to month only then,
    over as many rows as the calendar gives.
    """
    posted = F.trunc(iso_timestamp("lastmodifieddate").cast("date"), "month")
    settled = remittances.groupBy("claimid", posted.alias("_posted")).agg(
        F.sum(F.coalesce("paidamount", F.lit(0)) + F.coalesce("totaladjustmentamount", F.lit(0))).alias("_settled")
    )
    billed = latest_claim_version(claims).where("totalcharges is not null and billeddate is not null").select(
        "claimid", F.col("billeddate").cast("date").alias("_billed"), "totalcharges"
    )
    first = F.trunc("_billed", "month")
    received = billed.join(settled, "claimid").select(
        "claimid", "_billed", F.greatest("_posted", first).alias("_month"), (-F.col("_settled")).alias("_change"), F.coalesce("_posted", first).alias("_seen")
    )
    opened = billed.select("claimid", "_billed", first.alias("_month"), F.col("totalcharges").alias("_change"), first.alias("_seen"))
    changes = opened.unionByName(received)
    months = [row[0] for row in changes.select("_seen").distinct().collect()]  # no more than the calendar has

    monthly = changes.groupBy("claimid", "_billed", "_month").agg(F.sum("_change").alias("_change"))
    after = monthly.withColumn("_after", F.sum("_change").over(Window.partitionBy("claimid").orderBy("_month")))
    before = F.col("_after") - F.col("_change")
    zero = F.lit(0)
    shown = {
        "num_claims": lambda balance: (balance != 0).cast("long"),
        "open_amount": lambda balance: F.greatest(balance, zero),
        "overpaid_amount": lambda balance: F.least(balance, zero),
    }
    moved = after.groupBy("_billed", "_month").agg(*(F.sum(show(F.col("_after")) - show(before)).alias(name) for name, show in shown.items()))
    ends = F.array(*map(F.lit, months)).cast("array<date>")
    asked = moved.select("_billed").distinct().select("_billed", F.explode(F.filter(ends, lambda month: month >= first)).alias("_month"))
    so_far = Window.partitionBy("_billed").orderBy("_month")
    carried = moved.unionByName(asked.withColumn("_asked", F.lit(True)), True).select(
        "_billed", "_month", "_asked", *(F.coalesce(F.sum(name).over(so_far), zero).alias(name) for name in shown)
    )
    month_end = F.last_day("_month")
    aged = carried.where("_asked").groupBy(month_end.alias("month_end"), _bucket(F.date_diff(month_end, "_billed")).alias("age_bucket"))
    return aged.agg(
        F.sum("num_claims").alias("num_claims"),
        *(F.sum(name).cast("decimal(38,2)").alias(name) for name in ("open_amount", "overpaid_amount")),
    ).where("num_claims > 0")
