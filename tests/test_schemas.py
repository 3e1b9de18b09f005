"""Every job returns exactly its documented columns, in order, with their Spark SQL types."""

from __future__ import annotations

import pytest

from claimstar import jobs

# Output columns of each job, as Spark SQL type strings.
SCHEMAS = {
    "claims_by_month": "year int, month int, num_claims bigint, total_charges decimal(28,2), total_units decimal(38,0)",
    "paid_adjusted_by_region": (
        "region string, num_claims bigint, total_charges decimal(28,2), total_paid decimal(38,2), "
        "total_adjusted decimal(38,2), paid_share double"
    ),
    "approx_reconcile_claim_counts": "approx_staging_claims double, fact_rows bigint",
    "billed_paid_adjusted_by_payer": (
        "payer_name string, num_claims bigint, total_charges decimal(28,2), "
        "total_paid decimal(38,2), total_adjusted decimal(38,2)"
    ),
    "build_claims_star": "table_name string, row_count bigint",
    "charge_line_reconciliation": (
        "claimid bigint, totalcharges decimal(18,2), line_charges decimal(28,2), "
        "difference decimal(29,2)"
    ),
    "charges_by_region": "region string, total_charges decimal(28,2)",
    "claim_remittances": (
        "claimid bigint, eobpayerid string, total_paid_amount decimal(28,2), "
        "total_adjustment_amount decimal(28,2)"
    ),
    "claim_units": "claimid bigint, total_units decimal(38,0)",
    "claims_by_admission_type": "admission_type decimal(38,0), num_claims bigint",
    "claims_missing_keys": (
        "claimid bigint, missing_provider boolean, missing_patient boolean, "
        "missing_billed_date boolean"
    ),
    "claims_projection": (
        "claimid bigint, providerid bigint, patient_key string, billed_date date, "
        "totalcharges decimal(18,2), estamtdue decimal(18,2)"
    ),
    "claims_without_remittance": "claimid bigint",
    "default_key_counts": "missing_provider bigint, missing_patient bigint, missing_payer bigint, missing_date bigint",
    "describe_sources": "source_table string, ordinal int, column_name string, data_type string",
    "dim_date": (
        "dim_date_id bigint, full_date date, day int, weekday int, weekday_name string, month int, "
        "month_name string, year int, week int, quarter int"
    ),
    "dim_facility": (
        "dim_facility_id bigint, bedsize int, hospitaltype string, teachingstatus string, "
        "region string, geographicclassification string, facilityzip string"
    ),
    "dim_facility_unique": (
        "dim_facility_id bigint, bedsize int, hospitaltype string, teachingstatus string, "
        "region string, geographicclassification string, facilityzip string"
    ),
    "dim_patient": (
        "dim_patient_id string, unique_patient_key string, admission_type decimal(38,0), "
        "admission_source decimal(38,0)"
    ),
    "dim_patient_unique": (
        "dim_patient_id string, unique_patient_key string, admission_type decimal(38,0), "
        "admission_source decimal(38,0)"
    ),
    "dim_payer": "dim_payer_id string, payer_name string",
    "dim_payer_nulls_last": "dim_payer_id string, payer_name string",
    "dim_provider": (
        "dim_provider_id bigint, attending_npi decimal(38,0), rendering_npi decimal(38,0), "
        "provider_taxonomy string"
    ),
    "dim_provider_nulls_last": (
        "dim_provider_id bigint, attending_npi decimal(38,0), rendering_npi decimal(38,0), "
        "provider_taxonomy string"
    ),
    "facility_conflicts": "providerid bigint, record_count bigint, distinct_records bigint",
    "fact_charge_reconciliation": (
        "source_rows bigint, fact_rows bigint, source_total_charges decimal(28,2), "
        "fact_total_charges decimal(28,2)"
    ),
    "fact_claims": (
        "fact_claim_id bigint, provider_id bigint, facility_id bigint, patient_id string, "
        "payer_id string, date_id bigint, billed_date date, totalcharges decimal(18,2), "
        "estamtdue decimal(18,2), total_units decimal(38,0), total_paid_amount decimal(28,2), "
        "total_adjustment_amount decimal(28,2)"
    ),
    "fact_claims_nulls_last": (
        "fact_claim_id bigint, provider_id bigint, facility_id bigint, patient_id string, "
        "payer_id string, date_id bigint, billed_date date, totalcharges decimal(18,2), "
        "estamtdue decimal(18,2), total_units decimal(38,0), total_paid_amount decimal(28,2), "
        "total_adjustment_amount decimal(28,2)"
    ),
    "fact_claims_unique_dims": (
        "fact_claim_id bigint, provider_id bigint, facility_id bigint, patient_id string, "
        "payer_id string, date_id bigint, billed_date date, totalcharges decimal(18,2), "
        "estamtdue decimal(18,2), total_units decimal(38,0), total_paid_amount decimal(28,2), "
        "total_adjustment_amount decimal(28,2)"
    ),
    "fact_fanout_claims": "claimid bigint, claim_rows bigint, fact_rows bigint",
    "fact_row_count": "row_count bigint",
    "latest_claim_version": (
        "claimid bigint, providerid bigint, patient_key string, uniquepatient_key string, "
        "billeddate timestamp_ntz, importdate date, totalcharges decimal(18,2), "
        "estamtdue decimal(18,2), attendingphysiciannpi string, renderingprovidernpi string, "
        "attendingphysiciantaxonomy string, admissiontype string, admissionsource string, "
        "typeofbill string"
    ),
    "latest_remittance_per_claim": (
        "claimid bigint, eobpayerid string, eobpayername string, paidamount decimal(18,2), "
        "totaladjustmentamount decimal(18,2), lastmodifieddate string, claimstatuscode string"
    ),
    "missing_billed_date_count": "missing_date bigint",
    "orphan_charge_lines": (
        "claimid bigint, linenumber int, revenuecode string, units string, charges decimal(18,2), "
        "servicedate date"
    ),
    "orphan_remittances": (
        "claimid bigint, eobpayerid string, eobpayername string, paidamount decimal(18,2), "
        "totaladjustmentamount decimal(18,2), lastmodifieddate string, claimstatuscode string"
    ),
    "paid_vs_charged": "totalcharges decimal(18,2), total_paid_amount decimal(28,2)",
    "patients_multiple_admission_types": "dim_patient_id string, admission_types bigint",
    "payer_name_changes": "eobpayerid string, name_count bigint",
    "payer_names_shared": "payer_name string, payer_ids bigint",
    "preview_table": (
        "claimid bigint, providerid bigint, patient_key string, uniquepatient_key string, "
        "billeddate timestamp_ntz, importdate date, totalcharges decimal(18,2), "
        "estamtdue decimal(18,2), attendingphysiciannpi string, renderingprovidernpi string, "
        "attendingphysiciantaxonomy string, admissiontype string, admissionsource string, "
        "typeofbill string"
    ),
    "provider_attribute_conflicts": "providerid bigint, claim_rows bigint, versions bigint",
    "providers_without_facility": "providerid bigint, claim_rows bigint",
    "publish_dashboard": "report string, row_count bigint",
    "reconcile_claim_counts": "staging_claims bigint, fact_rows bigint",
    "remittance_totals_stream": (
        "claimid bigint, eobpayerid string, total_paid_amount decimal(28,2), "
        "total_adjustment_amount decimal(28,2)"
    ),
    "repeated_claim_ids": "claimid bigint, row_count bigint, distinct_rows bigint",
    "replace_table": (
        "claimid bigint, providerid bigint, patient_key string, uniquepatient_key string, "
        "billeddate timestamp_ntz, importdate date, totalcharges decimal(18,2), "
        "estamtdue decimal(18,2), attendingphysiciannpi string, renderingprovidernpi string, "
        "attendingphysiciantaxonomy string, admissiontype string, admissionsource string, "
        "typeofbill string"
    ),
    "denial_and_reversal_counts": (
        "eobpayerid string, payer_name string, num_remittances bigint, num_denied bigint, "
        "num_reversed bigint, reversed_amount decimal(28,2)"
    ),
    "remittance_lag": "lag_bucket string, num_claims bigint",
    "billed_paid_adjusted_cube": (
        "billed_year int, region string, payer_name string, num_claims bigint, "
        "total_charges decimal(28,2), total_paid decimal(38,2), total_adjusted decimal(38,2)"
    ),
    "charges_by_revenue_code": (
        "revenue_code string, num_lines bigint, total_charges decimal(28,2), "
        "median_charge decimal(18,2), p90_charge decimal(18,2)"
    ),
    "open_balances": (
        "claimid bigint, totalcharges decimal(18,2), total_paid decimal(28,2), "
        "total_adjusted decimal(28,2), balance decimal(30,2)"
    ),
    "patient_identities": "patient_key string, person_id string",
    "payment_run_off": (
        "billed_year int, billed_quarter int, quarters_later int, paid decimal(28,2), cumulative_paid decimal(38,2)"
    ),
    "quarantine_source_rows": "source_table string, outcome string, row_count bigint",
    "query_star_by_name": "provider_taxonomy string, num_claims bigint, total_charges decimal(28,2)",
    "report_totals_gap": (
        "fact_total_paid decimal(38,2), report_total_paid decimal(38,2), "
        "fact_total_charges decimal(38,2), report_total_charges decimal(38,2)"
    ),
    "source_exact_duplicates": "source_table string, row_count bigint, distinct_rows bigint",
    "source_null_counts": "source_table string, column_name string, row_count bigint, null_count bigint",
    "stage_claim_sources": "source_table string, row_count bigint",
    "star_duplicate_keys": "dimension string, key_value string, row_count bigint",
    "top_payers_by_claims": "payer string, num_claims bigint",
    "top_payers_by_paid": "payer_name string, total_paid decimal(38,2)",
    "units_by_quarter": "quarter int, total_units decimal(38,0)",
    "units_by_year_quarter": "year int, quarter int, total_units decimal(38,0)",
    "unparsable_value_counts": "source_table string, column_name string, non_null bigint, unparsable bigint",
    "validate_star": "check string, metric string, value bigint",
    "provider_history": (
        "dim_provider_id bigint, valid_from date, valid_to date, attending_npi decimal(38,0), "
        "rendering_npi decimal(38,0), provider_taxonomy string, num_claims bigint"
    ),
    "repeat_billing_candidates": (
        "claimid_a bigint, claimid_b bigint, patient_key string, days_apart int, "
        "charges_a decimal(18,2), charges_b decimal(18,2)"
    ),
    "reversal_matches": (
        "claimid bigint, eobpayerid string, reversal_time timestamp_ntz, reversed_amount decimal(18,2), "
        "payment_time timestamp_ntz, payment_amount decimal(18,2)"
    ),
    "care_episodes": "patient_key string, start_date date, end_date date, num_claims bigint, total_charges decimal(28,2)",
    "payer_name_variants": "name_a string, name_b string, edits int, remittances_a bigint, remittances_b bigint",
    "late_payment_alerts": "claimid bigint, billed_date date, due_date date, first_remittance_date date",
    "revenue_code_sets": "revenue_codes string, num_codes int, num_claims bigint",
    "receivables_by_month_end": (
        "month_end date, age_bucket string, num_claims bigint, open_amount decimal(38,2), overpaid_amount decimal(38,2)"
    ),
    "claim_process_paths": "path string, num_claims bigint, median_days int",
    "claims_against_peers": (
        "claimid bigint, hospitaltype string, admission_type decimal(38,0), totalcharges decimal(18,2), "
        "num_peers bigint, median_charge decimal(18,2), charge_rank double"
    ),
    "patients_by_any_period": "first_month date, last_month date, num_patients double",
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_job_schema(spark, data_root, name):
    df = getattr(jobs, name)(spark, str(data_root / "sf0.001"))
    assert ", ".join(f"{n} {t}" for n, t in df.dtypes) == SCHEMAS[name]
