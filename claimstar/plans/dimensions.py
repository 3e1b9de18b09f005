"""The five dimensions of the claims star.

* ``dim_date``: one row per observed billing date, numbered in date order.
* ``dim_provider``: per provider, the attributes of its most recent claim row.
* ``dim_facility``: distinct facility records, defaults filled afterwards.
* ``dim_patient``: distinct patient attribute combinations, parsed first.
* ``dim_payer``: per payer id, the name on its most recently modified remittance.

Facility and patient keys may repeat, exactly as the source data allows; the
``unique=True`` variants keep one row per key. Recency ties are broken by the
remaining output columns, so every build is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimstar.functions import ascending, calendar_columns, iso_timestamp, lenient_number, newest_first, with_default
from claimstar.operators import fill_defaults, latest_per_key
from claimstar.plans.sql_text import iso_time_sql, number_sql

FACILITY_ATTRIBUTES = ("bedsize", "hospitaltype", "teachingstatus", "region", "geographicclassification", "facilityzip")
# Defaults of the facility attributes, applied after the distinct step.
FACILITY_DEFAULTS = {
    "bedsize": 0,
    "hospitaltype": "unknown",
    "teachingstatus": "unknown",
    "region": "unknown",
    "geographicclassification": "unknown",
}


def _zero():
    return F.lit(0).cast("decimal(38,0)")


def dim_date(claims: DataFrame) -> DataFrame:
    """Observed billing dates, numbered 1..N in ascending order, with calendar attributes.

    The numbering window runs in one task over the distinct dates only, whose
    number is bounded by the days of the billing span, not by the claims.
    """
    dates = (
        claims.where(F.col("billeddate").isNotNull())
        .select(F.col("billeddate").cast("date").alias("full_date"))
        .distinct()
    )
    numbered = dates.withColumn("dim_date_id", F.row_number().over(Window.orderBy("full_date")).cast("long"))
    return numbered.select("dim_date_id", "full_date", *[c.alias(n) for n, c in calendar_columns("full_date").items()])


def provider_attributes(claims: DataFrame) -> DataFrame:
    """Per claim row with a provider: parsed physician numbers and taxonomy."""
    return claims.where(F.col("providerid").isNotNull()).select(
        F.col("providerid").alias("dim_provider_id"),
        F.coalesce(lenient_number("attendingphysiciannpi"), _zero()).alias("attending_npi"),
        F.coalesce(lenient_number("renderingprovidernpi"), _zero()).alias("rendering_npi"),
        with_default("attendingphysiciantaxonomy", "unknown").alias("provider_taxonomy"),
        "importdate",
        "billeddate",
    )


def dim_provider(claims: DataFrame, nulls: str = "first") -> DataFrame:
    """One row per provider id: values of its claim row with the latest import, then billing, date.

    ``nulls="first"`` counts a missing date as the newest, ``"last"`` as the oldest.
    """
    latest = latest_providers(provider_attributes(claims), nulls)
    return latest.select("dim_provider_id", "attending_npi", "rendering_npi", "provider_taxonomy")


def latest_providers(rows: DataFrame, nulls: str = "first") -> DataFrame:
    """Per provider id the latest of some rows of :func:`provider_attributes`, to which later rows can be added."""
    order = [newest_first("importdate", nulls), newest_first("billeddate", nulls)]
    order += ascending(["attending_npi", "rendering_npi", "provider_taxonomy"])
    return latest_per_key(rows, ["dim_provider_id"], order)


def dim_facility(facilities: DataFrame, unique: bool = False) -> DataFrame:
    """Distinct facility records, then defaults; ``unique=True`` keeps the first row per id."""
    distinct = facilities.select(F.col("providerid").alias("dim_facility_id"), *FACILITY_ATTRIBUTES).distinct()
    filled = fill_defaults(distinct, FACILITY_DEFAULTS)
    if unique:
        filled = first_facilities(filled)
    return filled.select("dim_facility_id", *FACILITY_ATTRIBUTES)


def first_facilities(rows: DataFrame) -> DataFrame:
    """The first row per facility id in attribute order."""
    return latest_per_key(rows, ["dim_facility_id"], ascending(FACILITY_ATTRIBUTES))


def patient_attributes(claims: DataFrame) -> DataFrame:
    """Per claim row: patient key, unique key and admission codes after parsing and defaults."""
    return claims.select(
        F.col("patient_key").alias("dim_patient_id"),
        with_default("uniquepatient_key", "unknown").alias("unique_patient_key"),
        F.coalesce(lenient_number("admissiontype"), _zero()).alias("admission_type"),
        F.coalesce(lenient_number("admissionsource"), _zero()).alias("admission_source"),
    )


def dim_patient(claims: DataFrame, unique: bool = False) -> DataFrame:
    """Distinct parsed patient rows; ``unique=True`` keeps the first row per patient key."""
    rows = patient_attributes(claims).distinct()
    return first_patients(rows) if unique else rows


def first_patients(rows: DataFrame) -> DataFrame:
    """The first row per patient key in attribute order."""
    return latest_per_key(rows, ["dim_patient_id"], ascending(["unique_patient_key", "admission_type", "admission_source"]))


def payer_attributes(remittances: DataFrame) -> DataFrame:
    """Per remittance with a payer: its name and when it was modified."""
    return remittances.where(F.col("eobpayerid").isNotNull()).select(
        F.col("eobpayerid").alias("dim_payer_id"),
        with_default("eobpayername", "unknown").alias("payer_name"),
        iso_timestamp("lastmodifieddate").alias("modified"),
    )


def latest_payers(payers: DataFrame, nulls: str = "first") -> DataFrame:
    """The latest of the given payer attributes for each payer id."""
    return latest_per_key(payers, ["dim_payer_id"], [newest_first("modified", nulls), *ascending(["payer_name"])])


def dim_payer(remittances: DataFrame, nulls: str = "first") -> DataFrame:
    """One row per payer id, named as on its latest remittance by modification time.

    ``nulls="first"`` counts an unreadable or missing time as the newest, ``"last"`` as the oldest.
    """
    return latest_payers(payer_attributes(remittances), nulls).select("dim_payer_id", "payer_name")


# Reference SQL (DuckDB) -------------------------------------------------

DIM_DATE_SQL = """
WITH dates AS (
  SELECT DISTINCT CAST(billeddate AS DATE) AS full_date FROM claimdetail WHERE billeddate IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY full_date) AS BIGINT) AS dim_date_id,
       full_date,
       CAST(day(full_date) AS INTEGER) AS day,
       CAST(dayofweek(full_date) AS INTEGER) AS weekday,
       strftime(full_date, '%A') AS weekday_name,
       CAST(month(full_date) AS INTEGER) AS month,
       strftime(full_date, '%B') AS month_name,
       CAST(year(full_date) AS INTEGER) AS year,
       CAST(week(full_date) AS INTEGER) AS week,
       CAST(quarter(full_date) AS INTEGER) AS quarter
FROM dates
"""

_PROVIDER_SQL = f"""
WITH parsed AS (
  SELECT providerid AS dim_provider_id,
         CAST(COALESCE({number_sql('attendingphysiciannpi')}, 0) AS DECIMAL(38,0)) AS attending_npi,
         CAST(COALESCE({number_sql('renderingprovidernpi')}, 0) AS DECIMAL(38,0)) AS rendering_npi,
         COALESCE(attendingphysiciantaxonomy, 'unknown') AS provider_taxonomy,
         importdate, billeddate
  FROM claimdetail WHERE providerid IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY dim_provider_id
    ORDER BY importdate DESC NULLS {{nulls}}, billeddate DESC NULLS {{nulls}},
             attending_npi ASC NULLS LAST, rendering_npi ASC NULLS LAST, provider_taxonomy ASC NULLS LAST) AS rn
  FROM parsed
)
SELECT dim_provider_id, attending_npi, rendering_npi, provider_taxonomy FROM ranked WHERE rn = 1
"""
DIM_PROVIDER_SQL = _PROVIDER_SQL.replace("{nulls}", "FIRST")
DIM_PROVIDER_NULLS_LAST_SQL = _PROVIDER_SQL.replace("{nulls}", "LAST")

DIM_FACILITY_SQL = """
SELECT dim_facility_id,
       COALESCE(bedsize, 0) AS bedsize,
       COALESCE(hospitaltype, 'unknown') AS hospitaltype,
       COALESCE(teachingstatus, 'unknown') AS teachingstatus,
       COALESCE(region, 'unknown') AS region,
       COALESCE(geographicclassification, 'unknown') AS geographicclassification,
       facilityzip
FROM (SELECT DISTINCT providerid AS dim_facility_id, bedsize, hospitaltype, teachingstatus, region,
                      geographicclassification, facilityzip
      FROM facilitydetail) AS records
"""

DIM_FACILITY_UNIQUE_SQL = f"""
WITH facility AS ({DIM_FACILITY_SQL}),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY dim_facility_id
    ORDER BY bedsize ASC NULLS LAST, hospitaltype ASC NULLS LAST, teachingstatus ASC NULLS LAST,
             region ASC NULLS LAST, geographicclassification ASC NULLS LAST, facilityzip ASC NULLS LAST) AS rn
  FROM facility
)
SELECT dim_facility_id, bedsize, hospitaltype, teachingstatus, region, geographicclassification, facilityzip
FROM ranked WHERE rn = 1
"""

DIM_PATIENT_SQL = f"""
SELECT DISTINCT patient_key AS dim_patient_id,
       COALESCE(uniquepatient_key, 'unknown') AS unique_patient_key,
       CAST(COALESCE({number_sql('admissiontype')}, 0) AS DECIMAL(38,0)) AS admission_type,
       CAST(COALESCE({number_sql('admissionsource')}, 0) AS DECIMAL(38,0)) AS admission_source
FROM claimdetail
"""

DIM_PATIENT_UNIQUE_SQL = f"""
WITH patient AS ({DIM_PATIENT_SQL}),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY dim_patient_id
    ORDER BY unique_patient_key ASC NULLS LAST, admission_type ASC NULLS LAST, admission_source ASC NULLS LAST) AS rn
  FROM patient
)
SELECT dim_patient_id, unique_patient_key, admission_type, admission_source FROM ranked WHERE rn = 1
"""

_PAYER_SQL = f"""
WITH parsed AS (
  SELECT eobpayerid AS dim_payer_id,
         COALESCE(eobpayername, 'unknown') AS payer_name,
         {iso_time_sql('lastmodifieddate')} AS modified
  FROM eobdetail WHERE eobpayerid IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY dim_payer_id ORDER BY modified DESC NULLS {{nulls}}, payer_name ASC NULLS LAST) AS rn
  FROM parsed
)
SELECT dim_payer_id, payer_name FROM ranked WHERE rn = 1
"""
DIM_PAYER_SQL = _PAYER_SQL.replace("{nulls}", "FIRST")
DIM_PAYER_NULLS_LAST_SQL = _PAYER_SQL.replace("{nulls}", "LAST")
