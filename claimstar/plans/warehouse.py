"""Full-refresh build of the claims warehouse, and publishing its dashboard.

``build_warehouse`` stages the four sources as snapshots, writes the five
dimensions and then the fact as new table versions, runs the checks against the
new tables and the snapshots, drops the snapshots and finally commits all six
tables with one commit record, the completion marker. A build that stops
anywhere before that record leaves the previously committed tables in place; a
rerun writes fresh versions and commits them, giving the same tables.

Dimensions are read back from their stored files before the fact joins them,
so the fact's join planning sees real file sizes and small dimensions are
broadcast by Spark's size check rather than by assumption.
"""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstar.plans.checks import validate_star
from claimstar.plans.dimensions import (
    dim_date,
    dim_facility,
    dim_patient,
    first_facilities,
    first_patients,
    latest_payers,
    latest_providers,
    payer_attributes,
    provider_attributes,
)
from claimstar.plans.fact import (
    DIMENSION_NAMES,
    STAR_TABLES,
    Star,
    build_dimensions,
    number_fact,
    weighted_fact_rows,
)
from claimstar.plans.reports import DASHBOARD, key_totals
from claimstar.plans.rollups import claim_remittances, claim_units, merged_rollups, remittance_rollup, settled
from claimstar.sources import (
    CHARGES,
    CLAIMS,
    FACILITIES,
    REMITTANCES,
    SOURCE_TABLES,
    TableStore,
    TableVersion,
    source,
)

log = logging.getLogger(__name__)

# Names of the tables that a refresh starts from begin with this.
KNOWN = "refreshed_"
# The fact of a refreshed star is stored in this many parts, of which each takes this many neighbouring claim ids in turn.
PART, PARTS, PART_CLAIMS = "part", 1024, 1 << 14

CHARGES_BY_SPECIALTY = """
SELECT provider_taxonomy, COUNT(*) AS num_claims, SUM(totalcharges) AS total_charges
FROM fact_claims JOIN dim_provider ON provider_id = dim_provider_id
GROUP BY provider_taxonomy
"""


@dataclass(frozen=True)
class WarehouseBuild:
    """What a build wrote (``table_name``, ``row_count``) and what its checks found."""

    tables: DataFrame
    checks: DataFrame


def stage_sources(store: TableStore, sources: Mapping[str, DataFrame]) -> dict[str, tuple[DataFrame, int]]:
    """Snapshot each source for this run: lower-case columns, required columns checked, all rows kept."""
    checked = {name: source(sources[name], name) for name in SOURCE_TABLES}
    return store.stage_all(checked)


def _write_star(
    store: TableStore, dims: Mapping[str, DataFrame], claims: DataFrame, units: DataFrame, remittances: DataFrame
) -> dict[str, TableVersion]:
    """Write the dimensions and then the fact that refers to them; nothing is committed."""
    versions = store.write_all({name: dims[name] for name in DIMENSION_NAMES})
    log.info("wrote dimensions %s", {name: v.row_count for name, v in versions.items()})
    stored = {name: store.read_version(v) for name, v in versions.items()}
    weighted = weighted_fact_rows(claims, units, remittances, **stored)
    numbered = number_fact(weighted, scratch=store.staging_path("fact_numbering"))
    versions["fact_claims"] = store.write(numbered, "fact_claims", commit=False)
    log.info("wrote fact_claims with %d rows", versions["fact_claims"].row_count)
    return versions


def build_warehouse(spark: SparkSession, sources: Mapping[str, DataFrame], target: str, *, unique: bool = False) -> WarehouseBuild:
    """Rebuild the six star tables under ``target`` from the four sources.

    ``unique`` keeps one facility and one patient row per key, so that the fact
    has exactly one row per claim row.
    """
    store = TableStore(spark, target)
    started = time.monotonic()
    try:
        staged_counts = stage_sources(store, sources)
        staged = {name: snap for name, (snap, _) in staged_counts.items()}
        log.info("staged %s", {name: rows for name, (_, rows) in staged_counts.items()})
        dims = build_dimensions(staged[CLAIMS], staged[REMITTANCES], staged[FACILITIES], unique=unique)
        versions = _write_star(store, dims, staged[CLAIMS], claim_units(staged[CHARGES]), claim_remittances(staged[REMITTANCES]))
        star = Star(**{name: store.read_version(versions[name]) for name in STAR_TABLES})
        checks = validate_star(star, staged[CLAIMS]).collect()
        log.info("checks %s", {f"{r.check}.{r.metric}": r.value for r in checks})
    finally:
        store.drop_staging()
    store.commit([versions[name] for name in STAR_TABLES])
    log.info("committed the star under %s in %.1f s", target, time.monotonic() - started)
    tables = spark.createDataFrame(
        [(name, versions[name].row_count) for name in STAR_TABLES], "table_name string, row_count bigint"
    )
    return WarehouseBuild(tables, spark.createDataFrame(checks, "check string, metric string, value bigint"))


def _part(claimid: str) -> Column:
    """The part of the fact that a claim lies in: claims with neighbouring ids, often billed at about the same time, share one."""
    return F.coalesce(F.pmod(F.floor(F.col(claimid) / PART_CLAIMS), F.lit(PARTS)), F.lit(0)).cast("int").alias(PART)


def _dated(new: DataFrame, old: DataFrame) -> DataFrame:
    """The stored dates, and the new ones numbered after them."""
    added = dim_date(new).join(old.select("full_date"), "full_date", "left_anti")
    last = old.agg(F.coalesce(F.max("dim_date_id"), F.lit(0))).first()[0]
    # The window runs over dates, whose number is bounded by the calendar.
    numbered = added.withColumn("dim_date_id", F.row_number().over(Window.orderBy("full_date")).cast("long") + last)
    return old.unionByName(numbered)


def refresh_warehouse(spark: SparkSession, sources: Mapping[str, DataFrame], target: str, delivery: str) -> Star:
    """Add a delivery of source rows to the star under ``target``; return the star over all rows delivered so far.

    ``sources`` holds the new rows of all four sources, some of which may be empty.
    The star has one facility and one patient row per key, and equals a full
    rebuild, in whatever order and portions the rows arrive, but for the numbers
    given to fact rows and dates.

    The fact is stored in parts by claim id, and so is what is known of each claim:
    its rows, its units and its remittances so far. A delivery rewrites the parts
    that hold its claims, or claims of a facility that was unknown before; all others stay as they are.
    The dimensions, which are small beside the fact, are merged with the new rows.
    Everything becomes visible by one commit, so a refresh that stops midway changes
    nothing, and a ``delivery`` that has been added is not added again. Names of deliveries consist
    of letters, digits, ``-`` and ``_``. Refreshes of one target must not overlap, and
    a full build into it is replaced by the next refresh.
    """
    if not re.fullmatch(r"[A-Za-z0-9_-]+", delivery):
        raise ValueError(f"not a name for a delivery: {delivery!r}")
    store = TableStore(spark, target)
    known = {name.removeprefix(KNOWN): version for name, version in store.current().items() if name.startswith(KNOWN)}
    rows = {name: source(sources[name], name) for name in SOURCE_TABLES}
    deliveries = spark.createDataFrame([], "delivery string, last_fact_id bigint")
    if known:
        deliveries = store.read_version(known["deliveries"])
        if not deliveries.where(F.col("delivery") == delivery).isEmpty():
            log.info("delivery %s is in the star already", delivery)
            return read_star(spark, target)

    def with_known(name: str, new: DataFrame) -> DataFrame:
        return store.read_version(known[name]).unionByName(new) if known else new

    try:
        of_claims = {
            CLAIMS: rows[CLAIMS].select("claimid", "providerid", "patient_key", "billeddate", "totalcharges", "estamtdue"),
            CHARGES: claim_units(rows[CHARGES]),
            REMITTANCES: remittance_rollup(rows[REMITTANCES]),
        }
        new = {name: table for name, (table, _) in store.stage_all(of_claims).items()}
        facilities = dim_facility(rows[FACILITIES], unique=True)
        dims = {
            "dim_date": _dated(rows[CLAIMS], store.read_version(known["dim_date"])) if known else dim_date(rows[CLAIMS]),
            "latest_providers": latest_providers(with_known("latest_providers", provider_attributes(rows[CLAIMS]))),
            "dim_facility": first_facilities(with_known("dim_facility", facilities)),
            "dim_patient": first_patients(with_known("dim_patient", dim_patient(rows[CLAIMS], unique=True))),
            "latest_payers": latest_payers(with_known("latest_payers", payer_attributes(rows[REMITTANCES]))),
        }
        versions = store.write_all(dims)
        latest = {name: store.read_version(version) for name, version in versions.items()}
        named = {
            "dim_provider": latest["latest_providers"].drop("importdate", "billeddate"),
            "dim_payer": latest["latest_payers"].select("dim_payer_id", "payer_name"),
        }
        versions |= store.write_all(named)

        changed = [table.select(_part("claimid")) for table in new.values()]
        if known:
            first_seen = facilities.join(store.read_version(known["dim_facility"]), "dim_facility_id", "left_anti")
            billing = store.read_version(known[CLAIMS]).join(first_seen, F.col("providerid") == F.col("dim_facility_id"), "left_semi")
            changed.append(billing.select(_part("claimid")))
        parts = [row[0] for row in reduce(DataFrame.union, changed).distinct().collect()]
        log.info("delivery %s changes %d of %d parts of the fact", delivery, len(parts), PARTS)

        def in_parts(name: str) -> DataFrame:
            return store.read_parts(known[name], PART, parts).unionByName(new[name]) if known else new[name]

        units = in_parts(CHARGES).groupBy("claimid").agg(F.sum("total_units").cast("decimal(38,0)").alias("total_units"))
        so_far = {CLAIMS: in_parts(CLAIMS), CHARGES: units, REMITTANCES: merged_rollups(in_parts(REMITTANCES))}
        for name, table in so_far.items():
            versions[name] = store.write_parts(table.withColumn(PART, _part("claimid")).repartition(PART), name, PART, known.get(name))
        claims, units, remittances = (store.read_parts(versions[name], PART, parts) for name in so_far)
        star = {name: store.read_version(versions[name]) for name in DIMENSION_NAMES}
        weighted = weighted_fact_rows(claims, units, settled(remittances), **star)
        numbered = number_fact(weighted, scratch=store.staging_path("fact_numbering"), keep=["claimid"])
        last = deliveries.agg(F.coalesce(F.max("last_fact_id"), F.lit(0))).first()[0]
        fact = numbered.withColumn("fact_claim_id", F.col("fact_claim_id") + last).withColumn(PART, _part("claimid")).drop("claimid")
        versions["fact_claims"] = store.write_parts(fact, "fact_claims", PART, known.get("fact_claims"))
        # Rows that are written anew get new numbers, so none is given twice.
        added = spark.createDataFrame([(delivery, last + versions["fact_claims"].row_count)], deliveries.schema)
        versions["deliveries"] = store.write(deliveries.unionByName(added).coalesce(1), "deliveries", commit=False)
    finally:
        store.drop_staging()
    # A full build replaces the star's tables, but not what the next refresh starts from.
    store.commit([replace(version, name=f"{KNOWN}{name}") for name, version in versions.items()] + [versions[name] for name in STAR_TABLES])
    log.info("added delivery %s to the star under %s", delivery, target)
    return Star(**{name: store.read_version(versions[name]) for name in STAR_TABLES})


def read_star(spark: SparkSession, target: str) -> Star:
    """The committed star under ``target``."""
    store = TableStore(spark, target)
    current = store.current()
    missing = [name for name in STAR_TABLES if name not in current]
    if missing:
        raise KeyError(f"no committed star under {target}: missing {missing}")
    return Star(**{name: store.read_version(current[name]) for name in STAR_TABLES})


def register_star(spark: SparkSession, target: str) -> Star:
    """Make the committed tables under ``target`` known to SQL in this session, each under its plain name."""
    star = read_star(spark, target)
    for name, table in star.tables().items():
        table.createOrReplaceTempView(name)
    return star


def query_star(spark: SparkSession, target: str, query: str) -> DataFrame:
    """The result of a SQL query over the committed tables under ``target``, which it calls by their plain names.

    The names are known to this query only; views of the same names in the caller's session stay as they are.
    """
    session = spark.newSession()
    for setting in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(setting, spark.conf.get(setting))
    register_star(session, target)
    return session.sql(query)


def publish_dashboard(spark: SparkSession, target: str, year: int = 2022) -> DataFrame:
    """Compute the six dashboard reports from the committed star and replace their tables together.

    The fact is read twice: once for the per-key totals of five reports (held
    in memory or on executor disk while the reports run, and recomputed from the
    stored fact if an executor is lost), and once for the row-level report.
    """
    star = read_star(spark, target)
    totals = key_totals(star.fact_claims).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals.count()
        star = replace(star, key_totals=totals)
        store = TableStore(spark, target)
        params = {"units_by_quarter": {"year": year}, "top_payers_by_claims": {"k": 5}, "top_payers_by_paid": {"k": 10}}
        frames = {name: report(star, **params.get(name, {})) for name, report in DASHBOARD.items()}
        written = list(store.write_all(frames).values())
        store.commit(written)
        log.info("published %s", {v.name: v.row_count for v in written})
    finally:
        totals.unpersist()
    return spark.createDataFrame([(v.name, v.row_count) for v in written], "report string, row_count bigint")


def snapshot_sources(spark: SparkSession, sources: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Store a committed snapshot ``<source>_staging`` of each source; one row per source with its rows."""
    store = TableStore(spark, target)
    checked = {name: source(sources[name], name) for name in SOURCE_TABLES}
    written = store.write_all({f"{name}_staging": df for name, df in checked.items()})
    store.commit(list(written.values()))
    return spark.createDataFrame(
        [(name.removesuffix("_staging"), v.row_count) for name, v in written.items()],
        "source_table string, row_count bigint",
    )


# Reference SQL (DuckDB) -------------------------------------------------

# Rows of each source snapshot.
STAGE_CLAIM_SOURCES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS source_table, (SELECT COUNT(*) FROM {name}) AS row_count" for name in SOURCE_TABLES
)

# A table stored in place of an earlier one reads back as exactly its input rows.
REPLACED_CLAIMS_SQL = "SELECT * FROM claimdetail"
