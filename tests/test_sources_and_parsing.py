"""Source reading rules and the lenient readers."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from helpers import rows_of

from claimstar import jobs
from claimstar.functions import iso_timestamp, lenient_number, reads_as_number
from claimstar.plans.checks import approx_reconcile_claim_counts, reconcile_claim_counts
from claimstar.sources import MissingColumnError, describe_sources, preview, read_sources, source

NUMBERS = [
    ("1.5", Decimal(2)),
    ("-2.5", Decimal(-3)),
    ("001", Decimal(1)),
    (" 2", Decimal(2)),
    ("3 ", Decimal(3)),
    ("0.25", Decimal(0)),
    ("+5", Decimal(5)),
    (".5", Decimal(1)),
    ("5.", Decimal(5)),
    ("N/A", None),
    ("UNK", None),
    ("", None),
    ("1,200", None),
    ("1e3", None),
    ("12345-6789", None),
    ("O", None),
    (None, None),
]

TIMES = [
    ("2022-03-04 05:06:07", datetime(2022, 3, 4, 5, 6, 7)),
    ("2022-03-04T05:06:07.123456", datetime(2022, 3, 4, 5, 6, 7, 123456)),
    ("2022-03-04", datetime(2022, 3, 4)),
    ("03/04/2022", None),
    ("20220304", None),
    ("0000-00-00 00:00:00", None),
    ("2022-02-30", None),
    ("2022-1-1", None),
    ("2022-01-01 24:00:00", None),
    ("not a date", None),
    ("", None),
    (None, None),
]


def test_lenient_number(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBERS], "t string")
    got = [r.n for r in df.select(lenient_number("t").alias("n")).collect()]
    assert got == [n for _, n in NUMBERS]
    flags = [r.ok for r in df.select(reads_as_number("t").alias("ok")).collect()]
    assert flags == [None if t is None else n is not None for t, n in NUMBERS]


def test_iso_timestamp(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
    assert [r.ts for r in df.select(iso_timestamp("t").alias("ts")).collect()] == [ts for _, ts in TIMES]


def test_columns_are_lower_cased_and_extra_columns_kept(spark):
    df = spark.createDataFrame([(1, "7", "x")], "ClaimId bigint, UNITS string, Extra string")
    assert source(df, "claimchargedetail").columns == ["claimid", "units", "extra"]


def test_missing_required_column_names_table_and_column(spark):
    df = spark.createDataFrame([(1,)], "claimid bigint")
    with pytest.raises(MissingColumnError, match="claimchargedetail.*units"):
        source(df, "claimchargedetail")


def test_describe_sources_reads_schemas(spark, data_root):
    rows = describe_sources(spark, read_sources(spark, str(data_root / "sf0.001"))).collect()
    types = {(r.source_table, r.column_name): r.data_type for r in rows}
    assert types[("claimdetail", "billeddate")] == "timestamp_ntz"
    assert types[("claimdetail", "totalcharges")] == "decimal(18,2)"
    assert types[("claimchargedetail", "linenumber")] == "int"
    assert [r.ordinal for r in rows if r.source_table == "eobdetail"] == list(range(1, 8))


def test_preview_returns_rows_of_the_table(spark, data_root):
    claims = read_sources(spark, str(data_root / "odd"), ["claimdetail"])["claimdetail"]
    shown = preview(claims, 10).collect()
    assert len(shown) == 10
    everything = {tuple(r) for r in claims.collect()}
    assert all(tuple(r) in everything for r in shown)
    assert preview(claims.limit(0), 10).collect() == []


def test_results_do_not_depend_on_the_session_time_zone(spark, data_root):
    source = str(data_root / "odd")
    names = ("dim_date", "claim_remittances", "dim_payer", "latest_remittance_per_claim")
    in_utc = {name: rows_of(getattr(jobs, name)(spark, source).collect()) for name in names}
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for name in names:
            assert rows_of(getattr(jobs, name)(spark, source).collect()) == in_utc[name], name
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
