"""The history of providers' physician numbers and specialties."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.functions import ascending, newest_first
from claimstar.operators import latest_per_key, valid_on, versions
from claimstar.plans.dimensions import provider_attributes
from claimstar.sources import TableStore

RECORD = ("attending_npi", "rendering_npi", "provider_taxonomy")


@dataclass(frozen=True)
class ProviderHistory:
    """The stored versions, and every claim row with the start of the version valid when it was billed."""

    versions: DataFrame
    claims: DataFrame


def provider_versions(claims: DataFrame) -> DataFrame:
    """Every version of a provider's record with its first and last day of validity.

    On each day the record is that of the provider's latest claim row imported by
    then: highest import date, then billing date, a missing one counting as newest,
    then the smallest numbers and specialty. Rows without an import date don't count.
    """
    rows = provider_attributes(claims).where(F.col("importdate").isNotNull())
    daily = latest_per_key(rows, ["dim_provider_id", "importdate"], [newest_first("billeddate"), *ascending(RECORD)])
    return versions(daily, "dim_provider_id", "importdate", RECORD)


def write_provider_history(spark: SparkSession, claims: DataFrame, target: str) -> ProviderHistory:
    """Store the providers' history, and the claims with their version, as tables under ``target``.

    ``provider_history`` has a row per provider and version, with ``num_claims``, the
    claim rows billed while it was valid. ``claim_provider_versions`` has every claim row with
    ``provider_valid_from``, which together with the provider's id points at the
    version valid on the billing day. Claims billed before the first version point at the
    first one; those without a provider, a billing day or any version at none. Both
    tables become visible at once.
    """
    store = TableStore(spark, target)
    history = store.read_version(store.write(provider_versions(claims), "provider_versions", commit=False))
    billed = F.col("billeddate").cast("date")
    days = valid_on(claims.select(F.col("providerid").alias("dim_provider_id"), billed.alias("day")), history, "dim_provider_id", "day")
    days = days.select(F.col("dim_provider_id").alias("_provider"), F.col("day").alias("_day"), F.col("valid_from").alias("provider_valid_from"))
    versioned = claims.join(days, (F.col("providerid") == F.col("_provider")) & (billed == F.col("_day")), "left").drop("_provider", "_day")
    stored_claims = store.write(versioned, "claim_provider_versions", commit=False)

    counts = store.read_version(stored_claims).groupBy(F.col("providerid").alias("dim_provider_id"), F.col("provider_valid_from").alias("valid_from"))
    counted = history.join(counts.agg(F.count("*").alias("num_claims")), ["dim_provider_id", "valid_from"], "left")
    counted = counted.select("dim_provider_id", "valid_from", "valid_to", *RECORD, F.coalesce("num_claims", F.lit(0).cast("long")).alias("num_claims"))
    stored_history = store.write(counted, "provider_history", commit=False)
    store.commit([stored_history, stored_claims])
    return ProviderHistory(store.read_version(stored_history), store.read_version(stored_claims))
