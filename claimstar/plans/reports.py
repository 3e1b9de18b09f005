"""Dashboard reports over the star.

Each report joins the fact to one dimension and aggregates. The fact is first
aggregated on the dimension's key, on the map side of the fact scan, so the
join meets one row per key instead of every fact row; the dimension's repeated
keys then multiply the per-key totals exactly as they would multiply fact rows.
The fact may be the stored one (one row per fact row) or weighted fact rows
(``_copies`` per row); both give the same results.

Several reports read the same fact: :func:`key_totals` computes the per-key
totals of all of them in a single pass (grouping sets), and reports given a
star with those totals read them instead of scanning the fact again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstar.operators import COPIES, expand_copies, one_row, top_k
from claimstar.plans.checks import fact_weight
from claimstar.plans.fact import Star


def _weighted_sum(fact: DataFrame, col: str) -> Column:
    """Sum of ``col`` over the fact rows a row stands for; NULLs skipped, NULL if all are NULL."""
    if COPIES in fact.columns:
        return F.sum(F.col(col) * F.col(COPIES))
    return F.sum(col)


def _rows(fact: DataFrame) -> Column:
    return F.sum(fact_weight(fact)).cast("long")


# The fact keys that reports join on, and the per-key totals they read.
REPORT_KEYS = ("facility_id", "patient_id", "date_id", "payer_id")
MEASURES = ("_rows", "_charges", "_units", "_paid", "_adjusted")


def _measures(fact: DataFrame) -> list[Column]:
    return [
        _rows(fact).alias("_rows"),
        _weighted_sum(fact, "totalcharges").alias("_charges"),
        _weighted_sum(fact, "total_units").alias("_units"),
        _weighted_sum(fact, "total_paid_amount").alias("_paid"),
        _weighted_sum(fact, "total_adjustment_amount").alias("_adjusted"),
    ]


def key_totals(fact: DataFrame) -> DataFrame:
    """Per facility, patient, date and payer key of the fact: rows and amount totals, in one pass.

    ``_key`` names the key a row totals; the other key columns are NULL there.
    The result has one row per distinct key, far fewer than fact rows.
    """
    keyed = fact.groupingSets([[k] for k in REPORT_KEYS], *REPORT_KEYS).agg(
        *_measures(fact), *[F.grouping(k).alias(f"_not_{k}") for k in REPORT_KEYS]
    )
    which = F.when(F.col("_not_facility_id") == 0, "facility_id")
    for k in REPORT_KEYS[1:]:
        which = which.when(F.col(f"_not_{k}") == 0, k)
    return keyed.select(which.alias("_key"), *REPORT_KEYS, *MEASURES)


def _per_key(star: Star, key: str) -> DataFrame:
    """Totals per value of one fact key, from the star's key totals or from the fact."""
    if star.key_totals is not None:
        return star.key_totals.where(F.col("_key") == key).select(key, *MEASURES)
    return star.fact_claims.groupBy(key).agg(*_measures(star.fact_claims))


def charges_by_region(star: Star) -> DataFrame:
    """Billed charges per facility region, largest first (NULL first), the region 'unknown' left out."""
    per_facility = _per_key(star, "facility_id")
    regions = star.dim_facility.where(F.col("region") != "unknown").select("dim_facility_id", "region")
    joined = per_facility.join(regions, per_facility["facility_id"] == regions["dim_facility_id"])
    out = joined.groupBy("region").agg(F.sum("_charges").cast("decimal(28,2)").alias("total_charges"))
    return out.orderBy(F.desc_nulls_first("total_charges"), "region")


def claims_by_admission_type(star: Star) -> DataFrame:
    """Joined fact rows per admission type, largest first; type 0 (unknown) is kept."""
    per_patient = _per_key(star, "patient_id")
    patients = star.dim_patient.select("dim_patient_id", "admission_type")
    joined = per_patient.join(patients, per_patient["patient_id"] == patients["dim_patient_id"])
    out = joined.groupBy("admission_type").agg(F.sum("_rows").cast("long").alias("num_claims"))
    return out.orderBy(F.desc("num_claims"), "admission_type")


def _units_by_date(star: Star) -> DataFrame:
    per_date = _per_key(star, "date_id")
    dates = star.dim_date.select("dim_date_id", "year", "quarter")
    return per_date.join(dates, per_date["date_id"] == dates["dim_date_id"])


def units_by_quarter(star: Star, year: int = 2022) -> DataFrame:
    """Billed units per quarter of one year; a quarter without claims has no row."""
    joined = _units_by_date(star).where(F.col("year") == year)
    out = joined.groupBy("quarter").agg(F.sum("_units").cast("decimal(38,0)").alias("total_units"))
    return out.orderBy("quarter")


def units_by_year_quarter(star: Star) -> DataFrame:
    """Billed units per calendar year and quarter over the whole billing span."""
    out = _units_by_date(star).groupBy("year", "quarter").agg(
        F.sum("_units").cast("decimal(38,0)").alias("total_units")
    )
    return out.orderBy("year", "quarter")


def _per_payer_name(star: Star) -> DataFrame:
    """Per payer name (ids sharing a name merge): joined rows and amount totals."""
    per_payer = _per_key(star, "payer_id")
    payers = star.dim_payer.select("dim_payer_id", "payer_name")
    joined = per_payer.join(payers, per_payer["payer_id"] == payers["dim_payer_id"])
    return joined.groupBy("payer_name").agg(
        F.sum("_rows").cast("long").alias("num_claims"),
        F.sum("_charges").cast("decimal(28,2)").alias("total_charges"),
        F.sum("_paid").cast("decimal(38,2)").alias("total_paid"),
        F.sum("_adjusted").cast("decimal(38,2)").alias("total_adjusted"),
    )


def top_payers_by_claims(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` payer names with the most joined fact rows; ties to the smaller name."""
    totals = _per_payer_name(star).select(F.col("payer_name").alias("payer"), "num_claims")
    return top_k(totals, [F.desc("num_claims"), F.asc("payer")], k)


def top_payers_by_paid(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` payer names that paid the most; ties to the smaller name."""
    totals = _per_payer_name(star).select("payer_name", "total_paid")
    return top_k(totals, [F.desc_nulls_last("total_paid"), F.asc("payer_name")], k)


def billed_paid_adjusted_by_payer(star: Star) -> DataFrame:
    """Billed, paid and adjusted amounts per payer name."""
    return _per_payer_name(star).select("payer_name", "num_claims", "total_charges", "total_paid", "total_adjusted")


def paid_vs_charged(star: Star) -> DataFrame:
    """Charged and paid amounts of every fact row where both are positive; copies stay separate."""
    fact = star.fact_claims
    both = fact.where((F.col("totalcharges") > 0) & (F.col("total_paid_amount") > 0))
    if COPIES in fact.columns:
        both = expand_copies(both.select("totalcharges", "total_paid_amount", COPIES), COPIES)
    return both.select("totalcharges", "total_paid_amount")


def report_totals_gap(star: Star) -> DataFrame:
    """Paid and charged totals of the whole fact beside what the dashboard's inner joins keep."""
    per_payer = _per_key(star, "payer_id")
    per_facility = _per_key(star, "facility_id")
    payer_ids = star.dim_payer.select(F.col("dim_payer_id").alias("_payer")).distinct()
    paid_in_report = per_payer.join(payer_ids, per_payer["payer_id"] == payer_ids["_payer"], "left_semi")
    facility_rows = (
        star.dim_facility.where(F.col("region") != "unknown")
        .groupBy("dim_facility_id")
        .agg(F.count(F.lit(1)).alias("_facility_rows"))
    )
    charged_in_report = per_facility.join(
        facility_rows, per_facility["facility_id"] == facility_rows["dim_facility_id"]
    )
    return one_row(
        per_payer.agg(F.sum("_paid").cast("decimal(38,2)").alias("fact_total_paid")),
        per_facility.agg(F.sum("_charges").cast("decimal(38,2)").alias("fact_total_charges")),
        paid_in_report.agg(F.sum("_paid").cast("decimal(38,2)").alias("report_total_paid")),
        charged_in_report.agg(
            F.sum(F.col("_charges") * F.col("_facility_rows")).cast("decimal(38,2)").alias("report_total_charges")
        ),
    ).select("fact_total_paid", "report_total_paid", "fact_total_charges", "report_total_charges")


def paid_adjusted_by_region(star: Star) -> DataFrame:
    """Billed, paid and adjusted amounts per facility region, joined as the charges report joins.

    ``paid_share`` is paid over billed, NULL when nothing was billed. The region
    'unknown' is left out. Pass a star with unique dimensions, so that a provider with
    several facility records counts once.
    """
    per_facility = _per_key(star, "facility_id")
    regions = star.dim_facility.where(F.col("region") != "unknown").select("dim_facility_id", "region")
    joined = per_facility.join(regions, per_facility["facility_id"] == regions["dim_facility_id"])
    out = joined.groupBy("region").agg(
        F.sum("_rows").cast("long").alias("num_claims"),
        F.sum("_charges").cast("decimal(28,2)").alias("total_charges"),
        F.sum("_paid").cast("decimal(38,2)").alias("total_paid"),
        F.sum("_adjusted").cast("decimal(38,2)").alias("total_adjusted"),
    )
    share = F.when(F.col("total_charges") != 0, F.col("total_paid").cast("double") / F.col("total_charges").cast("double"))
    return out.withColumn("paid_share", share).orderBy(F.desc_nulls_first("total_charges"), "region")


def claims_by_month(star: Star) -> DataFrame:
    """Fact rows, billed charges and units per billing year and month; rows without a date are left out."""
    per_date = _per_key(star, "date_id")
    dates = star.dim_date.select("dim_date_id", "year", "month")
    joined = per_date.join(dates, per_date["date_id"] == dates["dim_date_id"])
    out = joined.groupBy("year", "month").agg(
        F.sum("_rows").cast("long").alias("num_claims"),
        F.sum("_charges").cast("decimal(28,2)").alias("total_charges"),
        F.sum("_units").cast("decimal(38,0)").alias("total_units"),
    )
    return out.orderBy("year", "month")


def billed_paid_adjusted_cube(star: Star) -> DataFrame:
    """Billed, paid and adjusted amounts by billing year, region and payer name, with every subtotal.

    A column that a row sums over is NULL there. Fact rows without a billing date have
    year 0, those without a facility or payer 'unknown'. Pass a star with unique
    dimensions, so that every fact row counts once at each level. The fact is
    summed per year and key before it is joined and before subtotals multiply rows.
    """
    year = F.coalesce(F.year("billed_date"), F.lit(0)).alias("billed_year")
    totals = star.fact_claims.groupBy(year, "facility_id", "payer_id").agg(*_measures(star.fact_claims))
    regions = star.dim_facility.select(F.col("dim_facility_id").alias("facility_id"), "region")
    payers = star.dim_payer.select(F.col("dim_payer_id").alias("payer_id"), "payer_name")
    named = totals.join(regions, "facility_id", "left").join(payers, "payer_id", "left")
    named = named.fillna("unknown", ["region", "payer_name"])
    return named.cube("billed_year", "region", "payer_name").agg(
        F.sum("_rows").cast("long").alias("num_claims"),
        F.sum("_charges").cast("decimal(28,2)").alias("total_charges"),
        F.sum("_paid").cast("decimal(38,2)").alias("total_paid"),
        F.sum("_adjusted").cast("decimal(38,2)").alias("total_adjusted"),
    )


DASHBOARD = {
    "charges_by_region": charges_by_region,
    "claims_by_admission_type": claims_by_admission_type,
    "units_by_quarter": units_by_quarter,
    "top_payers_by_claims": top_payers_by_claims,
    "top_payers_by_paid": top_payers_by_paid,
    "paid_vs_charged": paid_vs_charged,
}
