"""Source and star diagnostics: where duplicates, orphans, conflicts and fan-out come from.

Every diagnostic is a grouped aggregate or an anti-join. Both sides of an
anti-join are reduced to distinct keys first, and joins that bring rows back deal
each key over several tasks, so a claim with a large share of all charge lines or
remittances does not flood one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstar.functions import count_where, exact, reads_as_iso_time, reads_as_number
from claimstar.operators import join_spread, match_counts, null_counts, one_row, row_and_distinct_counts
from claimstar.plans.checks import fact_weight
from claimstar.plans.dimensions import (
    DIM_FACILITY_SQL,
    DIM_PATIENT_SQL,
    DIM_PAYER_SQL,
    FACILITY_ATTRIBUTES,
    provider_attributes,
)
from claimstar.plans.sql_text import iso_time_sql, number_sql


def _distinct_ids(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).where(F.col(col).isNotNull()).distinct()


def claims_without_remittance(claims: DataFrame, remittances: DataFrame) -> DataFrame:
    """Distinct claim ids that no remittance carries."""
    return _distinct_ids(claims, "claimid").join(_distinct_ids(remittances, "claimid"), "claimid", "left_anti")


def _without_claim(rows: DataFrame, claims: DataFrame) -> DataFrame:
    """The rows whose claim id is NULL or matches no claim, all columns, repeats kept.

    The ids are compared first, each once; only the rows of the few that match no
    claim are then looked up, dealt over several tasks for each id.
    """
    orphans = _distinct_ids(rows, "claimid").join(_distinct_ids(claims, "claimid"), "claimid", "left_anti")
    found = join_spread(rows, orphans, "claimid", "left_semi")
    return found.unionByName(rows.where(F.col("claimid").isNull())).select(*[exact(c) for c in rows.columns])


def orphan_charge_lines(charges: DataFrame, claims: DataFrame) -> DataFrame:
    """Charge lines whose claim id is NULL or matches no claim, all columns, repeats kept."""
    return _without_claim(charges, claims)


def orphan_remittances(remittances: DataFrame, claims: DataFrame) -> DataFrame:
    """Remittances whose claim id is NULL or matches no claim, all columns, repeats kept."""
    return _without_claim(remittances, claims)


def providers_without_facility(claims: DataFrame, facilities: DataFrame) -> DataFrame:
    """Billing providers without a facility record, with their claim row counts."""
    billing = claims.where(F.col("providerid").isNotNull()).groupBy("providerid").agg(F.count(F.lit(1)).alias("claim_rows"))
    return billing.join(_distinct_ids(facilities, "providerid"), "providerid", "left_anti")


def facility_conflicts(facilities: DataFrame) -> DataFrame:
    """Providers with more than one distinct facility record."""
    cols = ["providerid", *FACILITY_ATTRIBUTES]
    records = facilities.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))
    per_provider = records.groupBy("providerid").agg(
        F.sum("_rows").cast("long").alias("record_count"), F.count(F.lit(1)).alias("distinct_records")
    )
    return per_provider.where(F.col("distinct_records") > 1)


def payer_name_changes(remittances: DataFrame) -> DataFrame:
    """Payer ids whose remittances carry more than one distinct non-NULL name."""
    named = remittances.where(F.col("eobpayerid").isNotNull() & F.col("eobpayername").isNotNull())
    names = named.groupBy("eobpayerid").agg(F.count_distinct("eobpayername").alias("name_count"))
    return names.where(F.col("name_count") > 1)


def payer_names_shared(dim_payer: DataFrame) -> DataFrame:
    """Payer names that more than one payer id of the payer dimension carries."""
    shared = dim_payer.groupBy("payer_name").agg(F.count(F.lit(1)).alias("payer_ids"))
    return shared.where(F.col("payer_ids") > 1)


def patients_multiple_admission_types(dim_patient: DataFrame) -> DataFrame:
    """Patient keys whose dimension rows hold more than one admission type."""
    keyed = dim_patient.where(F.col("dim_patient_id").isNotNull())
    types = keyed.groupBy("dim_patient_id").agg(F.count_distinct("admission_type").alias("admission_types"))
    return types.where(F.col("admission_types") > 1)


def provider_attribute_conflicts(claims: DataFrame) -> DataFrame:
    """Providers whose claim rows disagree on physician numbers or taxonomy."""
    attrs = provider_attributes(claims)
    combos = attrs.groupBy("dim_provider_id", "attending_npi", "rendering_npi", "provider_taxonomy").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    per_provider = combos.groupBy(F.col("dim_provider_id").alias("providerid")).agg(
        F.sum("_rows").cast("long").alias("claim_rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_provider.where(F.col("versions") > 1)


def repeated_claim_ids(claims: DataFrame) -> DataFrame:
    """Claim ids on more than one row, with their number of distinct rows."""
    rows = claims.where(F.col("claimid").isNotNull())
    distinct = rows.groupBy(*[exact(c) for c in rows.columns]).agg(F.count(F.lit(1)).alias("_rows"))
    per_claim = distinct.groupBy("claimid").agg(
        F.sum("_rows").cast("long").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_claim.where(F.col("row_count") > 1)


def source_exact_duplicates(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Per source table: rows and distinct rows over all columns."""
    parts = [row_and_distinct_counts(df).select(F.lit(name).alias("source_table"), "*") for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_null_counts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Per column of every source: rows and NULLs."""
    parts = [null_counts(df, name) for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Text columns that the builds read leniently, with the reader each one uses.
LENIENT_COLUMNS = (
    ("claimdetail", "attendingphysiciannpi", "number"),
    ("claimdetail", "renderingprovidernpi", "number"),
    ("claimdetail", "admissiontype", "number"),
    ("claimdetail", "admissionsource", "number"),
    ("claimchargedetail", "units", "number"),
    ("eobdetail", "lastmodifieddate", "time"),
)


def unparsable_value_counts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Per leniently read column: non-NULL values and those that do not read; one pass per table."""
    parts = []
    for table in dict.fromkeys(t for t, _, _ in LENIENT_COLUMNS):
        cols = [(c, kind) for t, c, kind in LENIENT_COLUMNS if t == table]
        aggs = []
        for i, (c, kind) in enumerate(cols):
            reads = reads_as_number(c) if kind == "number" else reads_as_iso_time(c)
            aggs.append(F.count(c).alias(f"_nn{i}"))
            aggs.append(F.coalesce(count_where(F.col(c).isNotNull() & ~reads), F.lit(0)).alias(f"_bad{i}"))
        wide = sources[table].agg(*aggs)
        quads = ", ".join(
            f"'{table}', '{c}', cast(`_nn{i}` as bigint), cast(`_bad{i}` as bigint)" for i, (c, _) in enumerate(cols)
        )
        parts.append(wide.selectExpr(f"stack({len(cols)}, {quads}) as (source_table, column_name, non_null, unparsable)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def charge_line_reconciliation(claims: DataFrame, charges: DataFrame) -> DataFrame:
    """Claim totals that disagree with the sum of their charge lines (NULL against a value differs)."""
    pairs = claims.where(F.col("claimid").isNotNull()).select("claimid", "totalcharges").distinct()
    lines = charges.where(F.col("claimid").isNotNull()).groupBy("claimid").agg(
        F.sum("charges").cast("decimal(28,2)").alias("line_charges")
    )
    joined = pairs.join(lines, "claimid")
    differ = joined.where(~F.col("totalcharges").eqNullSafe(F.col("line_charges")))
    return differ.select(
        "claimid",
        "totalcharges",
        "line_charges",
        (F.col("line_charges") - F.col("totalcharges")).cast("decimal(29,2)").alias("difference"),
    )


def claims_missing_keys(claims: DataFrame) -> DataFrame:
    """Claim rows without a provider, a patient key or a billing date, with one flag each."""
    flags = {
        "missing_provider": F.col("providerid").isNull(),
        "missing_patient": F.col("patient_key").isNull(),
        "missing_billed_date": F.col("billeddate").isNull(),
    }
    any_missing = flags["missing_provider"] | flags["missing_patient"] | flags["missing_billed_date"]
    return claims.where(any_missing).select("claimid", *[c.alias(n) for n, c in flags.items()])


def fact_fanout_claims(claims: DataFrame, dim_facility: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Claim ids whose fact rows outnumber their claim rows because of repeated dimension keys."""
    rows = claims.where(F.col("claimid").isNotNull()).select("claimid", "providerid", "patient_key")
    fac = match_counts(dim_facility, "dim_facility_id", "_facility_rows")
    pat = match_counts(dim_patient, "dim_patient_id", "_patient_rows")
    # One provider can bill a large share of all claims.
    rows = join_spread(rows, fac.withColumnRenamed("dim_facility_id", "providerid"), "providerid")
    rows = rows.join(pat, rows["patient_key"] == pat["dim_patient_id"], "left")
    weight = F.coalesce(F.col("_facility_rows"), F.lit(1)) * F.coalesce(F.col("_patient_rows"), F.lit(1))
    per_claim = rows.groupBy("claimid").agg(
        F.count(F.lit(1)).alias("claim_rows"), F.sum(weight).cast("long").alias("fact_rows")
    )
    return per_claim.where(F.col("fact_rows") > F.col("claim_rows"))


def fact_charge_reconciliation(claims: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows and billed charges of the claim source beside those of the fact."""
    w = fact_weight(fact)
    return one_row(
        claims.agg(
            F.count(F.lit(1)).alias("source_rows"),
            F.sum("totalcharges").cast("decimal(28,2)").alias("source_total_charges"),
        ),
        fact.agg(
            F.coalesce(F.sum(w), F.lit(0)).cast("long").alias("fact_rows"),
            F.sum(F.col("totalcharges") * w).cast("decimal(28,2)").alias("fact_total_charges"),
        ),
    ).select("source_rows", "fact_rows", "source_total_charges", "fact_total_charges")


# Reference SQL (DuckDB) -------------------------------------------------

CLAIMS_WITHOUT_REMITTANCE_SQL = """
SELECT DISTINCT claimid FROM claimdetail c
WHERE claimid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM eobdetail e WHERE e.claimid = c.claimid)
"""

ORPHAN_CHARGE_LINES_SQL = """
SELECT * FROM claimchargedetail l
WHERE l.claimid IS NULL OR NOT EXISTS (SELECT 1 FROM claimdetail c WHERE c.claimid = l.claimid)
"""

ORPHAN_REMITTANCES_SQL = """
SELECT * FROM eobdetail e
WHERE e.claimid IS NULL OR NOT EXISTS (SELECT 1 FROM claimdetail c WHERE c.claimid = e.claimid)
"""

PROVIDERS_WITHOUT_FACILITY_SQL = """
SELECT providerid, COUNT(*) AS claim_rows FROM claimdetail c
WHERE providerid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM facilitydetail f WHERE f.providerid = c.providerid)
GROUP BY providerid
"""

FACILITY_CONFLICTS_SQL = """
WITH records AS (
  SELECT providerid, COUNT(*) AS n FROM facilitydetail
  GROUP BY providerid, bedsize, hospitaltype, teachingstatus, region, geographicclassification, facilityzip
)
SELECT providerid, CAST(SUM(n) AS BIGINT) AS record_count, COUNT(*) AS distinct_records
FROM records GROUP BY providerid HAVING COUNT(*) > 1
"""

PAYER_NAME_CHANGES_SQL = """
SELECT eobpayerid, COUNT(DISTINCT eobpayername) AS name_count FROM eobdetail
WHERE eobpayerid IS NOT NULL AND eobpayername IS NOT NULL
GROUP BY eobpayerid HAVING COUNT(DISTINCT eobpayername) > 1
"""

PAYER_NAMES_SHARED_SQL = f"""
WITH dim_payer AS ({DIM_PAYER_SQL})
SELECT payer_name, COUNT(*) AS payer_ids FROM dim_payer GROUP BY payer_name HAVING COUNT(*) > 1
"""

PATIENTS_MULTIPLE_ADMISSION_TYPES_SQL = f"""
WITH dim_patient AS ({DIM_PATIENT_SQL})
SELECT dim_patient_id, COUNT(DISTINCT admission_type) AS admission_types FROM dim_patient
WHERE dim_patient_id IS NOT NULL GROUP BY dim_patient_id HAVING COUNT(DISTINCT admission_type) > 1
"""

PROVIDER_ATTRIBUTE_CONFLICTS_SQL = f"""
WITH attrs AS (
  SELECT providerid,
         COALESCE({number_sql('attendingphysiciannpi')}, 0) AS attending_npi,
         COALESCE({number_sql('renderingprovidernpi')}, 0) AS rendering_npi,
         COALESCE(attendingphysiciantaxonomy, 'unknown') AS provider_taxonomy
  FROM claimdetail WHERE providerid IS NOT NULL
), combos AS (
  SELECT providerid, COUNT(*) AS n FROM attrs GROUP BY providerid, attending_npi, rendering_npi, provider_taxonomy
)
SELECT providerid, CAST(SUM(n) AS BIGINT) AS claim_rows, COUNT(*) AS versions
FROM combos GROUP BY providerid HAVING COUNT(*) > 1
"""

REPEATED_CLAIM_IDS_SQL = """
WITH rows AS (
  SELECT claimid, COUNT(*) AS n FROM claimdetail WHERE claimid IS NOT NULL
  GROUP BY ALL_COLUMNS
)
SELECT claimid, CAST(SUM(n) AS BIGINT) AS row_count, COUNT(*) AS distinct_rows
FROM rows GROUP BY claimid HAVING SUM(n) > 1
""".replace(
    "ALL_COLUMNS",
    "claimid, providerid, patient_key, uniquepatient_key, billeddate, importdate, totalcharges, estamtdue, "
    "attendingphysiciannpi, renderingprovidernpi, attendingphysiciantaxonomy, admissiontype, admissionsource, "
    "typeofbill",
)

SOURCE_EXACT_DUPLICATES_SQL = """
SELECT 'claimdetail' AS source_table, (SELECT COUNT(*) FROM claimdetail) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM claimdetail)) AS distinct_rows
UNION ALL
SELECT 'claimchargedetail', (SELECT COUNT(*) FROM claimchargedetail),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM claimchargedetail))
UNION ALL
SELECT 'eobdetail', (SELECT COUNT(*) FROM eobdetail), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM eobdetail))
UNION ALL
SELECT 'facilitydetail', (SELECT COUNT(*) FROM facilitydetail),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM facilitydetail))
"""

UNPARSABLE_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source_table, '{c}' AS column_name, COUNT({c}) AS non_null,
       CAST(COALESCE(SUM(CASE WHEN {c} IS NOT NULL AND {number_sql(c) if kind == 'number' else iso_time_sql(c)} IS NULL
                  THEN 1 ELSE 0 END), 0) AS BIGINT) AS unparsable
FROM {t}"""
    for t, c, kind in LENIENT_COLUMNS
)

CHARGE_LINE_RECONCILIATION_SQL = """
WITH pairs AS (SELECT DISTINCT claimid, totalcharges FROM claimdetail WHERE claimid IS NOT NULL),
lines AS (SELECT claimid, CAST(SUM(charges) AS DECIMAL(28,2)) AS line_charges
          FROM claimchargedetail WHERE claimid IS NOT NULL GROUP BY claimid)
SELECT p.claimid, p.totalcharges, l.line_charges,
       CAST(l.line_charges - p.totalcharges AS DECIMAL(29,2)) AS difference
FROM pairs p JOIN lines l ON p.claimid = l.claimid
WHERE p.totalcharges IS DISTINCT FROM l.line_charges
"""

CLAIMS_MISSING_KEYS_SQL = """
SELECT claimid, providerid IS NULL AS missing_provider, patient_key IS NULL AS missing_patient,
       billeddate IS NULL AS missing_billed_date
FROM claimdetail WHERE providerid IS NULL OR patient_key IS NULL OR billeddate IS NULL
"""

FACT_FANOUT_CLAIMS_SQL = f"""
WITH dim_facility AS ({DIM_FACILITY_SQL}),
dim_patient AS ({DIM_PATIENT_SQL}),
fac AS (SELECT dim_facility_id, COUNT(*) AS n FROM dim_facility WHERE dim_facility_id IS NOT NULL GROUP BY 1),
pat AS (SELECT dim_patient_id, COUNT(*) AS n FROM dim_patient WHERE dim_patient_id IS NOT NULL GROUP BY 1),
per_row AS (
  SELECT c.claimid, COALESCE(fac.n, 1) * COALESCE(pat.n, 1) AS fact_rows
  FROM claimdetail c
  LEFT JOIN fac ON c.providerid = fac.dim_facility_id
  LEFT JOIN pat ON c.patient_key = pat.dim_patient_id
  WHERE c.claimid IS NOT NULL
)
SELECT claimid, COUNT(*) AS claim_rows, CAST(SUM(fact_rows) AS BIGINT) AS fact_rows
FROM per_row GROUP BY claimid HAVING SUM(fact_rows) > COUNT(*)
"""

# Columns of the sources as extracts deliver them, for the NULL census below.
SOURCE_COLUMNS = {
    "claimdetail": (
        "claimid", "providerid", "patient_key", "uniquepatient_key", "billeddate", "importdate", "totalcharges",
        "estamtdue", "attendingphysiciannpi", "renderingprovidernpi", "attendingphysiciantaxonomy",
        "admissiontype", "admissionsource", "typeofbill",
    ),
    "claimchargedetail": ("claimid", "linenumber", "revenuecode", "units", "charges", "servicedate"),
    "eobdetail": (
        "claimid", "eobpayerid", "eobpayername", "paidamount", "totaladjustmentamount", "lastmodifieddate",
        "claimstatuscode",
    ),
    "facilitydetail": (
        "providerid", "bedsize", "hospitaltype", "teachingstatus", "region", "geographicclassification",
        "facilityzip",
    ),
}

SOURCE_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, '{c}' AS column_name, COUNT(*) AS row_count, "
    f"COUNT(*) - COUNT({c}) AS null_count FROM {t}"
    for t, cols in SOURCE_COLUMNS.items()
    for c in cols
)
