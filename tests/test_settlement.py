"""Denials, lags, open balances and payments over time against rows worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import random
from calendar import monthrange
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal as D

from claimstar.plans.settlement import (
    denial_and_reversal_counts,
    open_balances,
    payment_run_off,
    receivables_by_month_end,
    remittance_lag,
)

REMITTANCES = (
    "claimid bigint, eobpayerid string, eobpayername string, paidamount decimal(18,2), "
    "lastmodifieddate string, claimstatuscode string"
)
CLAIMS = "claimid bigint, billeddate timestamp_ntz"


def _rows(df) -> set[tuple]:
    rows = [tuple(row) for row in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_denials_and_reversals_count_for_the_payer_they_name(spark):
    reversal = (1, "Y1", "OLD NAME", D("-50.00"), "2022-01-01", "22")
    remittances = [
        reversal,
        reversal,
        (1, "Y1", "NEW NAME", D("50.00"), "2022-02-01", "1"),
        (2, "Y1", "OLD NAME", None, "2021-12-31", "22"),
        (2, "Y1", "OLD NAME", D("0.00"), "2021-12-31", "4"),
        (3, "y1", None, D("10.00"), "2022-01-01", "04"),
        (3, "y1", None, D("-10.00"), "2022-01-01", None),
        (None, None, "NAMED", D("7.00"), None, "4"),
        (None, None, "NAMED", None, "no time", "22"),
    ]
    found = denial_and_reversal_counts(spark.createDataFrame(remittances, REMITTANCES))
    assert _rows(found) == {
        ("Y1", "NEW NAME", 5, 1, 3, D("-100.00")),
        ("y1", "unknown", 2, 0, 0, D("0.00")),
        (None, None, 2, 1, 1, D("0.00")),
    }
    assert denial_and_reversal_counts(spark.createDataFrame([], REMITTANCES)).count() == 0


def test_lags_fall_into_buckets_at_their_edges(spark):
    billed = datetime(2022, 1, 1, 23, 59)
    days = [-1, 0, 30, 31, 60, 61, 90, 91, 180, 181, 365, 366]
    claims = [(i, billed) for i in range(len(days))]
    remittances = [(i, "Y", "N", D(1), f"{billed + timedelta(days=n):%Y-%m-%d} 00:00:00", "1") for i, n in enumerate(days)]
    found = remittance_lag(spark.createDataFrame(claims, CLAIMS), spark.createDataFrame(remittances, REMITTANCES))
    pairs = ("0-30", "31-60", "61-90", "91-180", "181-365")
    assert _rows(found) == {("before billing", 1), ("over 365", 1), *((name, 2) for name in pairs)}


def test_lag_runs_from_first_billing_to_latest_readable_time(spark):
    claims = [
        (1, datetime(2022, 1, 1)),
        (1, datetime(2022, 6, 1)),
        (1, None),
        (2, None),
        (3, datetime(2022, 1, 1)),
        (4, datetime(2022, 1, 1)),
        (None, datetime(2022, 1, 1)),
    ]
    remittances = [
        (1, "Y", "N", D(1), "2022-02-15T10:00:00", "1"),
        (1, "Y", "N", D(1), "2022-01-02", "1"),
        (1, "Y", "N", D(1), "2022-02-30", "1"),
        (1, "Y", "N", D(1), None, "1"),
        (2, "Y", "N", D(1), "2022-01-02", "1"),
        (3, "Y", "N", D(1), "03/01/2022", "1"),
        (5, "Y", "N", D(1), "2022-01-02", "1"),
        (None, "Y", "N", D(1), "2022-01-02", "1"),
    ]
    claims, remittances = spark.createDataFrame(claims, CLAIMS), spark.createDataFrame(remittances, REMITTANCES)
    expected = {("31-60", 1), ("unknown", 2)}
    assert _rows(remittance_lag(claims, remittances)) == expected
    assert _rows(remittance_lag(claims.union(claims), remittances.union(remittances))) == expected
    assert remittance_lag(claims.limit(0), remittances).count() == 0


def test_open_balances_use_the_latest_claim_and_every_remittance(spark):
    claims = [
        (1, date(2022, 1, 1), D("100.00")),
        (1, date(2022, 2, 1), D("80.00")),  # the correction counts
        (2, date(2022, 1, 1), D("50.00")),
        (3, date(2022, 1, 1), D("50.00")),
        (4, date(2022, 1, 1), None),
        (5, date(2022, 1, 1), D("0.00")),
        (6, date(2022, 1, 1), D("-5.00")),
        (None, date(2022, 1, 1), D("9.00")),
    ]
    payment = (1, D("30.00"), D("5.00"))
    remittances = [payment, payment, (1, D("-10.00"), None), (2, D("40.00"), D("10.00")), (3, D("60.00"), None), (7, D("1.00"), None)]
    claims = spark.createDataFrame(claims, "claimid bigint, importdate date, totalcharges decimal(18,2)")
    claims = claims.selectExpr("*", "CAST(NULL AS timestamp_ntz) AS billeddate")
    remittances = spark.createDataFrame(remittances, "claimid bigint, paidamount decimal(18,2), totaladjustmentamount decimal(18,2)")
    assert _rows(open_balances(claims, remittances)) == {
        (1, D("80.00"), D("50.00"), D("10.00"), D("20.00")),
        (3, D("50.00"), D("60.00"), D("0.00"), D("-10.00")),
        (4, None, D("0.00"), D("0.00"), None),
        (6, D("-5.00"), D("0.00"), D("0.00"), D("-5.00")),
    }
    assert open_balances(claims.limit(0), remittances).count() == 0


def test_payments_add_up_from_the_quarter_of_the_first_billing(spark):
    claims = [(1, datetime(2021, 12, 31)), (1, datetime(2022, 5, 1)), (2, datetime(2021, 10, 1)), (3, datetime(2022, 1, 1)), (4, None)]
    early = (1, "Y", "N", D("10.00"), "2021-12-31 23:59:59", "1")
    remittances = [
        early,
        early,
        (2, "Y", "N", D("5.00"), "2022-01-01", "1"),
        (2, "Y", "N", D("-2.00"), "2023-01-01", "22"),
        (3, "Y", "N", D("7.00"), "2021-12-31", "1"),
        (3, "Y", "N", None, "2022-04-01", "1"),
        (3, "Y", "N", D("9.00"), "04/01/2022", "1"),
        (4, "Y", "N", D("9.00"), "2022-01-01", "1"),
        (5, "Y", "N", D("9.00"), "2022-01-01", "1"),
    ]
    found = payment_run_off(spark.createDataFrame(claims, CLAIMS), spark.createDataFrame(remittances, REMITTANCES))
    assert _rows(found) == {
        (2021, 4, 0, D("20.00"), D("20.00")),
        (2021, 4, 1, D("5.00"), D("25.00")),
        (2021, 4, 5, D("-2.00"), D("23.00")),
        (2022, 1, -1, D("7.00"), D("7.00")),
        (2022, 1, 1, None, D("7.00")),
    }


def test_receivables_equal_the_balances_of_every_month_end(spark):
    rng = random.Random(7)
    day = lambda: rng.choice([None, *(date(2021, 11, 20) + timedelta(days=n) for n in range(0, 500, 7))])
    claims = [(i, day(), rng.choice([None, D("0.00"), D("50.00"), D("80.00")])) for i in range(60)]
    remittances = [(rng.randrange(70), rng.choice([None, D("50.00"), D("-20.00")]), rng.choice([None, D("30.00")]), day()) for _ in range(90)]
    known = {i: (billed, amount) for i, billed, amount in claims if billed and amount is not None}
    received = [(i, (paid or 0) + (adjusted or 0), when or known[i][0]) for i, paid, adjusted, when in remittances if i in known]
    end = lambda d: d.replace(day=monthrange(d.year, d.month)[1])
    expected = defaultdict(lambda: (0, 0, 0))
    for close in {end(billed) for billed, _ in known.values()} | {end(when) for _, _, when in received}:
        for i, (billed, amount) in known.items():
            balance = amount - sum(paid for other, paid, when in received if other == i and when <= close)
            if billed <= close and balance:
                days = (close - billed).days
                bucket = next((name for top, name in ((30, "0-30"), (60, "31-60"), (90, "61-90"), (180, "91-180"), (365, "181-365")) if days <= top), "over 365")
                n, still_open, overpaid = expected[close, bucket]
                expected[close, bucket] = (n + 1, still_open + max(balance, 0), overpaid + min(balance, 0))
    bills = [(i, None if billed is None else datetime(billed.year, billed.month, billed.day, 9), date(2022, 1, 1), amount) for i, billed, amount in claims]
    sent = [(i, paid, adjusted, "no day" if when is None else f"{when} 10:00:00") for i, paid, adjusted, when in remittances]
    found = receivables_by_month_end(
        spark.createDataFrame(bills, "claimid bigint, billeddate timestamp_ntz, importdate date, totalcharges decimal(18,2)"),
        spark.createDataFrame(sent, "claimid bigint, paidamount decimal(18,2), totaladjustmentamount decimal(18,2), lastmodifieddate string"),
    )
    # A remittance without a readable day counts from billing on.
    assert {tuple(row)[:2]: tuple(row)[2:] for row in found.collect()} == expected
