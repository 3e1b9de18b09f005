"""Claims that may bill the same care twice."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstar.operators import close_pairs
from claimstar.plans.rollups import latest_claim_version

DAYS, PERCENT = 30, 5


def repeat_billing_candidates(claims: DataFrame, *, days: int = DAYS, percent: int = PERCENT) -> DataFrame:
    """Pairs of claims of one patient billed at most ``days`` apart, with charges that differ by at most ``percent``.

    Each claim counts as its latest version, so corrected and re-sent claims are no
    candidates. The difference is taken of the larger charge; both must be above 0.
    The providers may differ. Claims are compared only with those in neighbouring
    bands of time and amount, also for a patient with very many of them.
    """
    latest = latest_claim_version(claims).where("patient_key <> '' and billeddate is not null and totalcharges > 0")
    billed = latest.select("claimid", "patient_key", F.col("billeddate").cast("date").alias("billed"), "totalcharges")
    # Amounts that differ by a fixed share lie a fixed step apart on a logarithmic scale; the margin covers rounding.
    bands = {
        "days": (F.unix_date("billed"), days),
        "amount": (F.ln(F.col("totalcharges").cast("double")), -math.log(1 - percent / 100) + 1e-6),
    }
    pairs = close_pairs(billed, ["patient_key"], bands, "claimid")
    first, second = (F.when(F.col("a.claimid") < F.col("b.claimid"), F.col(x)).otherwise(F.col(y)) for x, y in (("a", "b"), ("b", "a")))
    ordered = pairs.select(first.alias("a"), second.alias("b"))
    apart = F.abs(F.date_diff("a.billed", "b.billed"))
    a, b = F.col("a.totalcharges"), F.col("b.totalcharges")
    alike = 100 * F.abs(a - b) <= percent * F.greatest(a, b)
    return ordered.where((apart <= days) & alike).select(
        F.col("a.claimid").alias("claimid_a"),
        F.col("b.claimid").alias("claimid_b"),
        "a.patient_key",
        apart.alias("days_apart"),
        a.alias("charges_a"),
        b.alias("charges_b"),
    )
