"""Runnable jobs: each takes a Spark session and a folder of source Parquet tables.

The folder holds ``claimdetail.parquet``, ``claimchargedetail.parquet``,
``eobdetail.parquet`` and ``facilitydetail.parquet``. Every job returns a
DataFrame; the ones that store tables (warehouse build, staging, dashboard,
table replacement, streaming totals) write under a fresh folder in the
session's checkpoint folder and return what they stored.
"""

from __future__ import annotations

from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from claimstar.plans import (
    charges,
    checks,
    diagnostics,
    expectations,
    paths,
    patients,
    payers,
    providers,
    quarantine,
    repeat_billing,
    reports,
    rollups,
    settlement,
    warehouse,
)
from claimstar.plans import dimensions as dims
from claimstar.plans.fact import Star, build_star
from claimstar.sources import (
    CHARGES,
    CLAIMS,
    FACILITIES,
    REMITTANCES,
    TableStore,
    describe_sources as describe,
    preview,
    read_sources,
    scratch_path,
)
from claimstar.streaming import current_remittance_totals, start_late_payment_alerts, start_remittance_totals
from claimstar.streaming import late_payment_alerts as alerts_on


def _star(spark: SparkSession, source_dir: str, *, numbered: bool = False, **options) -> Star:
    s = read_sources(spark, source_dir)
    return build_star(s[CLAIMS], s[CHARGES], s[REMITTANCES], s[FACILITIES], numbered=numbered, **options)


# Warehouse and storage ------------------------------------------------------


def build_claims_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the warehouse into a new scratch target; one row per written table."""
    target = scratch_path(spark, "claims-warehouse")
    return warehouse.build_warehouse(spark, read_sources(spark, source_dir), target).tables


def build_claims_star_unique_dims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh with one facility and one patient row per key, so one fact row per claim row; rows per table."""
    target = scratch_path(spark, "claims-warehouse")
    return warehouse.build_warehouse(spark, read_sources(spark, source_dir), target, unique=True).tables


def stage_claim_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot the four sources into a new scratch target; one row per source with its rows."""
    target = scratch_path(spark, "claims-staging")
    return warehouse.snapshot_sources(spark, read_sources(spark, source_dir), target)


def replace_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store all claim rows as a table in a scratch target, replacing it twice, and read it back."""
    store = TableStore(spark, scratch_path(spark, "claims-table"))
    claims = read_sources(spark, source_dir, [CLAIMS])[CLAIMS]
    store.replace(claims.limit(0), "claimdetail")
    return store.replace(claims, "claimdetail")


def preview_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to ten claim rows."""
    return preview(read_sources(spark, source_dir, [CLAIMS])[CLAIMS], 10)


def describe_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns and types of the four sources."""
    return describe(spark, read_sources(spark, source_dir))


def query_star_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse into a scratch target and ask it in SQL for the charges per physician specialty."""
    target = scratch_path(spark, "claims-warehouse")
    warehouse.build_warehouse(spark, read_sources(spark, source_dir), target, unique=True)
    return warehouse.query_star(spark, target, warehouse.CHARGES_BY_SPECIALTY)


def quarantine_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the sources into clean and quarantined tables in a scratch target; rows per source and outcome."""
    target = scratch_path(spark, "claims-quarantine")
    return quarantine.quarantine_source_rows(spark, read_sources(spark, source_dir), target)


def publish_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse into a scratch target, then write its six dashboard reports there."""
    target = scratch_path(spark, "claims-warehouse")
    warehouse.build_warehouse(spark, read_sources(spark, source_dir), target)
    return warehouse.publish_dashboard(spark, target)


def _stream_of(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    """The folder and the file names from which a source table can be read as a stream."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    # A stream reads folders. A table stored as a single file is picked from the folder around it.
    is_file = any(unquote(f).endswith(f"/{name}.parquet") for f in spark.read.parquet(path).inputFiles())
    return (source_dir, f"{name}.parquet") if is_file else (path, "*.parquet")


def remittance_totals_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the remittances through the running totals into a scratch target; the current totals."""
    target = scratch_path(spark, "remittance-totals")
    folder, pattern = _stream_of(spark, source_dir, REMITTANCES)
    start_remittance_totals(spark, folder, target, file_pattern=pattern).awaitTermination()
    return current_remittance_totals(spark, target)


def late_payment_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream claims and remittances into alerts; the claims without payment information 90 days after billing at the end of 2023."""
    target = scratch_path(spark, "late-payments")
    claims, remittances = _stream_of(spark, source_dir, CLAIMS), _stream_of(spark, source_dir, REMITTANCES)
    start_late_payment_alerts(spark, claims, remittances, target).awaitTermination()
    return alerts_on(spark, target, date(2023, 12, 31))


# Checks ----------------------------------------------------------------------


def validate_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """All warehouse checks as (check, metric, value) rows, on the star built from the sources."""
    s = read_sources(spark, source_dir)
    star = build_star(s[CLAIMS], s[CHARGES], s[REMITTANCES], s[FACILITIES], numbered=False)
    return checks.validate_star(star, s[CLAIMS])


def star_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension keys that occur on more than one row, per dimension."""
    return checks.star_duplicate_keys(_star(spark, source_dir))


def fact_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """The number of fact rows."""
    return checks.fact_row_count(_star(spark, source_dir).fact_claims)


def reconcile_claim_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct source claim ids beside fact rows, to expose repeats and fan-out."""
    claims = read_sources(spark, source_dir, [CLAIMS])[CLAIMS]
    return checks.reconcile_claim_counts(claims, _star(spark, source_dir).fact_claims)


def approx_reconcile_claim_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """As reconcile_claim_counts, with an estimated distinct claim count for very large tables."""
    claims = read_sources(spark, source_dir, [CLAIMS])[CLAIMS]
    return checks.approx_reconcile_claim_counts(claims, _star(spark, source_dir).fact_claims)


def default_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows carrying each default key (provider 0, patient, payer 'unknown', date 0)."""
    return checks.default_key_counts(_star(spark, source_dir).fact_claims)


def missing_billed_date_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source claim rows without a billing date, to compare with the fact's default dates."""
    return checks.missing_billed_date_count(read_sources(spark, source_dir, [CLAIMS])[CLAIMS])


# Diagnostics -------------------------------------------------------------------


def fact_fanout_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim ids whose fact rows outnumber their claim rows because dimension keys repeat."""
    s = read_sources(spark, source_dir, [CLAIMS, FACILITIES])
    return diagnostics.fact_fanout_claims(s[CLAIMS], dims.dim_facility(s[FACILITIES]), dims.dim_patient(s[CLAIMS]))


def repeated_claim_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim ids sent more than once, with how many of their rows differ."""
    return diagnostics.repeated_claim_ids(read_sources(spark, source_dir, [CLAIMS])[CLAIMS])


def source_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct rows of every source table."""
    return diagnostics.source_exact_duplicates(read_sources(spark, source_dir))


def source_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs in every column of every source table."""
    return diagnostics.source_null_counts(read_sources(spark, source_dir))


def fact_charge_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and billed charges of the claim source beside those of the fact."""
    claims = read_sources(spark, source_dir, [CLAIMS])[CLAIMS]
    return diagnostics.fact_charge_reconciliation(claims, _star(spark, source_dir).fact_claims)


def claims_without_remittance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims that no remittance mentions yet."""
    s = read_sources(spark, source_dir, [CLAIMS, REMITTANCES])
    return diagnostics.claims_without_remittance(s[CLAIMS], s[REMITTANCES])


def orphan_charge_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charge lines of no known claim, which the fact drops."""
    s = read_sources(spark, source_dir, [CLAIMS, CHARGES])
    return diagnostics.orphan_charge_lines(s[CHARGES], s[CLAIMS])


def orphan_remittances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remittances of no known claim, whose money never reaches the fact."""
    s = read_sources(spark, source_dir, [CLAIMS, REMITTANCES])
    return diagnostics.orphan_remittances(s[REMITTANCES], s[CLAIMS])


def providers_without_facility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing providers without a facility record, so their facts get facility 0."""
    s = read_sources(spark, source_dir, [CLAIMS, FACILITIES])
    return diagnostics.providers_without_facility(s[CLAIMS], s[FACILITIES])


def facility_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facilities whose records disagree, the cause of repeated facility keys."""
    return diagnostics.facility_conflicts(read_sources(spark, source_dir, [FACILITIES])[FACILITIES])


def payer_name_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payer ids whose remittances carry several names."""
    return diagnostics.payer_name_changes(read_sources(spark, source_dir, [REMITTANCES])[REMITTANCES])


def payer_names_shared(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payer names carried by several payer ids, which payer reports merge."""
    remits = read_sources(spark, source_dir, [REMITTANCES])[REMITTANCES]
    return diagnostics.payer_names_shared(dims.dim_payer(remits))


def patients_multiple_admission_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients with several admission types, who repeat claims in the fact."""
    claims = read_sources(spark, source_dir, [CLAIMS])[CLAIMS]
    return diagnostics.patients_multiple_admission_types(dims.dim_patient(claims))


def unparsable_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values that lenient reading turns into NULL, per leniently read column."""
    return diagnostics.unparsable_value_counts(read_sources(spark, source_dir, [CLAIMS, CHARGES, REMITTANCES]))


def charge_line_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims whose billed total disagrees with the sum of their charge lines."""
    s = read_sources(spark, source_dir, [CLAIMS, CHARGES])
    return diagnostics.charge_line_reconciliation(s[CLAIMS], s[CHARGES])


def claims_missing_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim rows without a provider, patient key or billing date, with a flag for each."""
    return diagnostics.claims_missing_keys(read_sources(spark, source_dir, [CLAIMS])[CLAIMS])


def provider_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Providers whose claim rows disagree on physician numbers or taxonomy."""
    return diagnostics.provider_attribute_conflicts(read_sources(spark, source_dir, [CLAIMS])[CLAIMS])


# Dimensions, roll-ups and the fact ---------------------------------------------


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension: observed billing dates numbered in order, with calendar attributes."""
    return dims.dim_date(read_sources(spark, source_dir, [CLAIMS])[CLAIMS])


def dim_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    """The provider dimension: each provider's attributes from its latest claim row."""
    return dims.dim_provider(read_sources(spark, source_dir, [CLAIMS])[CLAIMS])


def dim_provider_nulls_last(spark: SparkSession, source_dir: str) -> DataFrame:
    """The provider dimension, counting a missing import or billing date as oldest."""
    return dims.dim_provider(read_sources(spark, source_dir, [CLAIMS])[CLAIMS], nulls="last")


def dim_facility(spark: SparkSession, source_dir: str) -> DataFrame:
    """The facility dimension: distinct records with defaults; ids may repeat."""
    return dims.dim_facility(read_sources(spark, source_dir, [FACILITIES])[FACILITIES])


def dim_facility_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """The facility dimension with one row per facility id."""
    return dims.dim_facility(read_sources(spark, source_dir, [FACILITIES])[FACILITIES], unique=True)


def dim_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """The patient dimension: distinct parsed attribute combinations; keys may repeat."""
    return dims.dim_patient(read_sources(spark, source_dir, [CLAIMS])[CLAIMS])


def dim_patient_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """The patient dimension with one row per patient key."""
    return dims.dim_patient(read_sources(spark, source_dir, [CLAIMS])[CLAIMS], unique=True)


def dim_payer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payer dimension: each payer id named as on its latest remittance."""
    return dims.dim_payer(read_sources(spark, source_dir, [REMITTANCES])[REMITTANCES])


def dim_payer_nulls_last(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payer dimension, counting an unreadable modification time as oldest."""
    return dims.dim_payer(read_sources(spark, source_dir, [REMITTANCES])[REMITTANCES], nulls="last")


def claim_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed units per claim, read leniently and summed."""
    return rollups.claim_units(read_sources(spark, source_dir, [CHARGES])[CHARGES])


def claim_remittances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid and adjusted totals per claim and the payer of its latest remittance."""
    return rollups.claim_remittances(read_sources(spark, source_dir, [REMITTANCES])[REMITTANCES])


def latest_remittance_per_claim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recently modified remittance of each claim, whole."""
    return rollups.latest_remittance_per_claim(read_sources(spark, source_dir, [REMITTANCES])[REMITTANCES])


def latest_claim_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest imported row of each claim id, collapsing corrections and re-sends."""
    return rollups.latest_claim_version(read_sources(spark, source_dir, [CLAIMS])[CLAIMS])


def claims_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """The claim columns the fact uses, with the billing time cut to a date."""
    return rollups.claims_projection(read_sources(spark, source_dir, [CLAIMS])[CLAIMS])


def fact_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """The numbered claims fact."""
    return _star(spark, source_dir, numbered=True).fact_claims


def fact_claims_unique_dims(spark: SparkSession, source_dir: str) -> DataFrame:
    """The numbered claims fact built with one facility and one patient row per key."""
    return _star(spark, source_dir, numbered=True, unique=True).fact_claims


def fact_claims_nulls_last(spark: SparkSession, source_dir: str) -> DataFrame:
    """The numbered claims fact, counting an unreadable remittance time as oldest for the payer."""
    return _star(spark, source_dir, numbered=True, payer_nulls="last").fact_claims


# Reports -----------------------------------------------------------------------


def charges_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard: billed charges per facility region."""
    return reports.charges_by_region(_star(spark, source_dir))


def claims_by_admission_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard: claims per admission type."""
    return reports.claims_by_admission_type(_star(spark, source_dir))


def units_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard: billed units per quarter of 2022."""
    return reports.units_by_quarter(_star(spark, source_dir), year=2022)


def units_by_year_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed units per year and quarter over the whole billing span."""
    return reports.units_by_year_quarter(_star(spark, source_dir))


def top_payers_by_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard: the five payer names with the most claims."""
    return reports.top_payers_by_claims(_star(spark, source_dir), k=5)


def top_payers_by_paid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard: the ten payer names that paid the most."""
    return reports.top_payers_by_paid(_star(spark, source_dir), k=10)


def paid_vs_charged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard: charged and paid amounts of every fact row where both are positive."""
    return reports.paid_vs_charged(_star(spark, source_dir))


def billed_paid_adjusted_by_payer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed, paid and adjusted amounts per payer name."""
    return reports.billed_paid_adjusted_by_payer(_star(spark, source_dir))


def report_totals_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid and charged money that the dashboard's inner joins leave out of the fact totals."""
    return reports.report_totals_gap(_star(spark, source_dir))


def paid_adjusted_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed, paid and adjusted amounts and the paid share per facility region."""
    return reports.paid_adjusted_by_region(_star(spark, source_dir, unique=True))


def claims_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows, billed charges and units per billing year and month."""
    return reports.claims_by_month(_star(spark, source_dir))


def denial_and_reversal_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Denied and reversed remittances per payer, which the paid totals net out."""
    return settlement.denial_and_reversal_counts(read_sources(spark, source_dir, [REMITTANCES])[REMITTANCES])


def remittance_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims by the days from billing to their latest remittance."""
    s = read_sources(spark, source_dir, [CLAIMS, REMITTANCES])
    return settlement.remittance_lag(s[CLAIMS], s[REMITTANCES])


def open_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims that payments and adjustments don't settle, with the amount still open or overpaid."""
    s = read_sources(spark, source_dir, [CLAIMS, REMITTANCES])
    return settlement.open_balances(s[CLAIMS], s[REMITTANCES])


def payment_run_off(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the money paid for each billing quarter builds up over the following quarters."""
    s = read_sources(spark, source_dir, [CLAIMS, REMITTANCES])
    return settlement.payment_run_off(s[CLAIMS], s[REMITTANCES])


def charges_by_revenue_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charge lines, billed amount, median and 90th percentile per revenue code."""
    return charges.charges_by_revenue_code(read_sources(spark, source_dir, [CHARGES])[CHARGES])


def patient_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which patient keys belong to the same person across providers."""
    return patients.patient_identities(read_sources(spark, source_dir, [CLAIMS])[CLAIMS])


def billed_paid_adjusted_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed, paid and adjusted amounts by billing year, region and payer, with every subtotal."""
    return reports.billed_paid_adjusted_cube(_star(spark, source_dir, unique=True))


def provider_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of a provider's physician numbers and specialty, with the claims billed while it was valid."""
    claims = read_sources(spark, source_dir, [CLAIMS])[CLAIMS]
    return providers.write_provider_history(spark, claims, scratch_path(spark, "provider-history")).versions


def repeat_billing_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of claims that may bill the same care twice, for review before payment."""
    return repeat_billing.repeat_billing_candidates(read_sources(spark, source_dir, [CLAIMS])[CLAIMS])


def reversal_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each reversed remittance the payment it takes back."""
    return settlement.reversal_matches(read_sources(spark, source_dir, [REMITTANCES])[REMITTANCES])


def care_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each patient's claims grouped into episodes of care."""
    s = read_sources(spark, source_dir, [CLAIMS, CHARGES])
    return patients.care_episodes(s[CLAIMS], s[CHARGES])


def payer_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payer names that are probably spellings of one name, which the payer reports count apart."""
    return payers.payer_name_variants(read_sources(spark, source_dir, [REMITTANCES])[REMITTANCES])


def revenue_code_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue codes that are often billed together on one claim."""
    return charges.revenue_code_sets(read_sources(spark, source_dir, [CHARGES])[CHARGES])


def patients_by_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many different patients were billed in any span of months, estimated from small stored summaries."""
    claims = read_sources(spark, source_dir, [CLAIMS])[CLAIMS]
    return patients.patients_by_any_period(patients.write_patient_summaries(spark, claims, scratch_path(spark, "patient-summaries")))


def claims_against_peers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each claim's charge beside those of similar claims, to find unusually high bills."""
    s = read_sources(spark, source_dir, [CLAIMS, FACILITIES])
    return charges.claims_against_peers(s[CLAIMS], s[FACILITIES])


def claim_process_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which ways claims take from care over billing to payment, denial or reversal, and how long they take."""
    s = read_sources(spark, source_dir, [CLAIMS, CHARGES, REMITTANCES])
    return paths.claim_process_paths(s[CLAIMS], s[CHARGES], s[REMITTANCES])


def receivables_by_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was still owed at every month end, by age of the claim."""
    s = read_sources(spark, source_dir, [CLAIMS, REMITTANCES])
    return settlement.receivables_by_month_end(s[CLAIMS], s[REMITTANCES])


def expected_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """What payers will probably pay for the claims billed since 2023, learned from earlier ones."""
    s, start = read_sources(spark, source_dir, [CLAIMS, REMITTANCES]), date(2023, 1, 1)
    levels = expectations.write_payment_levels(spark, s[CLAIMS], s[REMITTANCES], scratch_path(spark, "payment-levels"), start)
    return expectations.expected_payments(s[CLAIMS], levels, start)
