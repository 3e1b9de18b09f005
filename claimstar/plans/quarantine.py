"""Clean source tables for the warehouse, and the rows set aside with a reason.

A row is set aside if it names no claim, if it is a charge line or remittance of
a claim that no claim row carries, or if it repeats another row exactly. One of
the equal rows stays clean. Corrected versions of a claim and unreadable values stay,
since the warehouse has rules for them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.functions.columns import exact
from claimstar.operators import COPIES, expand_copies, join_spread
from claimstar.sources import CHARGES, CLAIMS, FACILITIES, REMITTANCES, SOURCE_TABLES, TableStore, source

CLEAN, QUARANTINED = "clean", "quarantined"
_FAULT = "_fault"


def _judged(table: DataFrame, name: str, claims: DataFrame) -> DataFrame:
    """The distinct rows of a source with how often each occurs and what is wrong with all of them, if anything."""
    rows = table.groupBy(*[exact(c) for c in table.columns]).agg(F.count(F.lit(1)).alias(COPIES))
    fault = F.lit(None).cast("string")
    if name != FACILITIES:
        fault = F.when(F.col("claimid").isNull(), "missing_claim")
    if name in (CHARGES, REMITTANCES):
        # Claim ids are compared before any line is moved; the unknown ones are few.
        ids = table.select("claimid").distinct()
        unknown = ids.join(claims.select("claimid").distinct(), "claimid", "left_anti").withColumn("_unknown", F.lit(True))
        rows = join_spread(rows, unknown, "claimid")
        fault = fault.when(F.col("_unknown"), "unknown_claim")
    return rows.select(*[exact(c) for c in table.columns], COPIES, fault.alias(_FAULT))


def quarantine_source_rows(spark: SparkSession, sources: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write ``<source>_clean`` and ``<source>_quarantined`` under ``target``; count the rows per source and outcome.

    Quarantined rows have their reason in a further column, ``outcome``. All eight
    tables are replaced together, so they always belong to the same sources.
    """
    store = TableStore(spark, target)
    checked = {name: source(sources[name], name) for name in SOURCE_TABLES}
    try:
        staged = store.stage_all({name: _judged(table, name, checked[CLAIMS]) for name, table in checked.items()})
        tables = {}
        for name, (rows, _) in staged.items():
            tables[f"{name}_{CLEAN}"] = rows.where(F.col(_FAULT).isNull()).drop(_FAULT, COPIES)
            surplus = F.when(F.col(_FAULT).isNull(), F.col(COPIES) - 1).otherwise(F.col(COPIES))
            reasons = rows.withColumns({COPIES: surplus, "outcome": F.coalesce(_FAULT, F.lit("repeated_row"))})
            tables[f"{name}_{QUARANTINED}"] = expand_copies(reasons.drop(_FAULT))
        written = store.write_all(tables)
    finally:
        store.drop_staging()
    store.commit(list(written.values()))

    outcomes = None
    for name in SOURCE_TABLES:
        clean = store.read_version(written[f"{name}_{CLEAN}"]).select(F.lit(CLEAN).alias("outcome"))
        both = clean.unionByName(store.read_version(written[f"{name}_{QUARANTINED}"]).select("outcome"))
        both = both.select(F.lit(name).alias("source_table"), "outcome")
        outcomes = both if outcomes is None else outcomes.unionByName(both)
    return outcomes.groupBy("source_table", "outcome").agg(F.count(F.lit(1)).alias("row_count"))


def clean_sources(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The clean tables under ``target`` by source name, ready for a warehouse build."""
    store = TableStore(spark, target)
    current = store.current()
    return {name: store.read_version(current[f"{name}_{CLEAN}"]) for name in SOURCE_TABLES}
