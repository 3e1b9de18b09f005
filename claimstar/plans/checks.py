"""Warehouse checks: duplicate dimension keys, fact rows, reconciliation, default keys.

The checks report and never assert. Each is a global or grouped aggregate,
partial on every task before a small shuffle; they are combined by unions of
one-row results, never by joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstar.functions import count_where
from claimstar.operators import COPIES, duplicate_keys, one_row, zero_if_null
from claimstar.plans.fact import DIMENSION_NAMES, Star

DIMENSION_KEYS = {
    "dim_date": "dim_date_id",
    "dim_provider": "dim_provider_id",
    "dim_facility": "dim_facility_id",
    "dim_patient": "dim_patient_id",
    "dim_payer": "dim_payer_id",
}


def fact_weight(fact: DataFrame) -> Column:
    """How many fact rows a row of ``fact`` stands for: its ``_copies``, or 1 for a stored fact."""
    return F.col(COPIES) if COPIES in fact.columns else F.lit(1)


def fact_rows_where(fact: DataFrame, predicate: Column) -> Column:
    """Fact rows, counting copies, where ``predicate`` holds; NULL over no rows."""
    return F.sum(F.when(predicate, fact_weight(fact)).otherwise(0))


def star_duplicate_keys(star: Star) -> DataFrame:
    """Per dimension, key values on more than one row: dimension, key_value (text), row_count."""
    parts = []
    for name in DIMENSION_NAMES:
        key = DIMENSION_KEYS[name]
        dups = duplicate_keys(getattr(star, name), [key])
        parts.append(dups.select(F.lit(name).alias("dimension"), F.col(key).cast("string").alias("key_value"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_row_count(fact: DataFrame) -> DataFrame:
    """One row: the number of fact rows (0 for an empty fact)."""
    return fact.agg(zero_if_null(F.sum(fact_weight(fact))).alias("row_count"))


def reconcile_claim_counts(claims: DataFrame, fact: DataFrame) -> DataFrame:
    """Distinct non-NULL source claim ids beside the number of fact rows."""
    return one_row(
        claims.agg(F.count_distinct("claimid").alias("staging_claims")),
        fact_row_count(fact).withColumnRenamed("row_count", "fact_rows"),
    )


def approx_reconcile_claim_counts(claims: DataFrame, fact: DataFrame, rsd: float = 0.005) -> DataFrame:
    """As :func:`reconcile_claim_counts`, with a HyperLogLog++ estimate of the distinct claim ids.

    The sketch is merged across tasks instead of shuffling every claim id;
    ``rsd`` is its relative standard deviation.
    """
    return one_row(
        claims.agg(F.approx_count_distinct("claimid", rsd).cast("double").alias("approx_staging_claims")),
        fact_row_count(fact).withColumnRenamed("row_count", "fact_rows"),
    )


def default_key_counts(fact: DataFrame) -> DataFrame:
    """Fact rows carrying each default key; all four are NULL on an empty fact."""
    return fact.agg(
        fact_rows_where(fact, F.col("provider_id") == 0).cast("long").alias("missing_provider"),
        fact_rows_where(fact, F.col("patient_id") == "unknown").cast("long").alias("missing_patient"),
        fact_rows_where(fact, F.col("payer_id") == "unknown").cast("long").alias("missing_payer"),
        fact_rows_where(fact, F.col("date_id") == 0).cast("long").alias("missing_date"),
    )


def missing_billed_date_count(claims: DataFrame) -> DataFrame:
    """Source claim rows without a billing date; NULL on an empty table."""
    return claims.agg(count_where(F.col("billeddate").isNull()).alias("missing_date"))


def validate_star(star: Star, claims: DataFrame) -> DataFrame:
    """All checks as rows of ``check``, ``metric``, ``value``; counts over no rows are 0.

    One Spark job, and one pass over each table: every fact metric comes from a
    single aggregate over the fact, every source metric from a single aggregate
    over the claims, and the per-dimension counts are unioned beside them.
    """
    dup_counts = [
        duplicate_keys(getattr(star, name), [DIMENSION_KEYS[name]]).agg(F.count(F.lit(1)).alias(name))
        for name in DIMENSION_NAMES
    ]
    fact = star.fact_claims
    fact_stats = fact.agg(
        zero_if_null(F.sum(fact_weight(fact))).alias("fact_rows"),
        zero_if_null(fact_rows_where(fact, F.col("provider_id") == 0)).alias("missing_provider"),
        zero_if_null(fact_rows_where(fact, F.col("patient_id") == "unknown")).alias("missing_patient"),
        zero_if_null(fact_rows_where(fact, F.col("payer_id") == "unknown")).alias("missing_payer"),
        zero_if_null(fact_rows_where(fact, F.col("date_id") == 0)).alias("fact_missing_date"),
    )
    claim_stats = claims.agg(
        F.count_distinct("claimid").alias("staging_claims"),
        zero_if_null(count_where(F.col("billeddate").isNull())).alias("source_missing_date"),
    )
    stats = one_row(*dup_counts, fact_stats, claim_stats)
    rows = [
        *[("duplicate_keys", name, name) for name in DIMENSION_NAMES],
        ("row_count", "fact_rows", "fact_rows"),
        ("reconcile", "staging_claims", "staging_claims"),
        ("reconcile", "fact_rows", "fact_rows"),
        ("default_keys", "missing_provider", "missing_provider"),
        ("default_keys", "missing_patient", "missing_patient"),
        ("default_keys", "missing_payer", "missing_payer"),
        ("default_keys", "missing_date", "fact_missing_date"),
        ("source_nulls", "missing_date", "source_missing_date"),
    ]
    triples = ", ".join(f"'{check}', '{metric}', cast(`{col}` as bigint)" for check, metric, col in rows)
    return stats.selectExpr(f"stack({len(rows)}, {triples}) as (`check`, metric, value)")
