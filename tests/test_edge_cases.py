"""Edge cases of the build: empty inputs, NULL and repeated claim ids, ties, look-alike defaults.

All rows here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

import golden
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from claimstar.plans import checks, dimensions


def _claim(claimid, providerid=10, patient="P", billed=datetime(2022, 3, 1), imported=None, charges="10.00"):
    return (claimid, providerid, patient, "U", billed, imported, D(charges), D(charges), "1", "2", "T", "1", "1")


def test_tied_recency_goes_to_the_smallest_value(spark):
    same_time = "2022-05-01 00:00:00"
    remits = [(1, "Y1", "ZETA", D(1), D(0), same_time), (2, "Y1", "ALPHA", D(1), D(0), same_time)]
    payer = dimensions.dim_payer(spark.createDataFrame(remits, golden.REMITTANCES_SCHEMA)).collect()
    assert [tuple(r) for r in payer] == [("Y1", "ALPHA")]
    claims = [_claim(1, imported=datetime(2022, 1, 1).date()), _claim(2, imported=datetime(2022, 1, 1).date())]
    claims[1] = claims[1][:8] + ("0",) + claims[1][9:]
    provider = dimensions.dim_provider(spark.createDataFrame(claims, golden.CLAIMS_SCHEMA)).collect()
    assert provider[0].attending_npi == D(0)


def test_null_region_and_literal_unknown_give_identical_facility_rows(spark):
    records = [(5, 10, "Acute", "Teaching", None, "Urban", "123"), (5, 10, "Acute", "Teaching", "unknown", "Urban", "123")]
    rows = dimensions.dim_facility(spark.createDataFrame(records, golden.FACILITIES_SCHEMA)).collect()
    assert len(rows) == 2 and rows[0] == rows[1]


def test_malformed_text_billing_date_fails_the_run(spark):
    claims = spark.createDataFrame([_claim(1)], golden.CLAIMS_SCHEMA).withColumn("billeddate", F.lit("not a date"))
    with pytest.raises(PySparkException):
        dimensions.dim_date(claims).collect()
