"""Provider history, repeated bills, reversals, episodes and patients per period against plain Python versions. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest

from claimstar.plans.patients import care_episodes, patients_by_any_period, write_patient_summaries
from claimstar.plans.providers import write_provider_history
from claimstar.plans.repeat_billing import repeat_billing_candidates
from claimstar.plans.settlement import reversal_matches

START = date(2022, 1, 1)


def _rows(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=str)


def _day(n):
    return None if n is None else START + timedelta(days=n)


PROVIDER_CLAIMS = (
    "providerid bigint, attendingphysiciannpi string, renderingprovidernpi string, attendingphysiciantaxonomy string, "
    "importdate date, billeddate timestamp_ntz"
)


def test_provider_versions_and_the_claims_they_hold_for(spark, scratch):
    def row(provider, npi, imported, billed):
        return (provider, npi, None, "T", _day(imported), None if billed is None else datetime(2022, 1, 1, 23) + timedelta(days=billed))

    claims = [row(1, "7", 10, 5), row(1, "8", 10, 4), row(1, "7", 12, 12), row(1, "9", 20, 19), row(1, "7", 30, 30)]
    claims += [row(1, "5", None, 25), row(1, "5", None, None), row(1, "9", 20, 19), row(2, "1", None, 3), row(None, "1", 1, 1)]
    history = write_provider_history(spark, spark.createDataFrame(claims, PROVIDER_CLAIMS), scratch)
    assert [row[:3] + row[5:] for row in _rows(history.versions)] == [
        (1, _day(10), _day(19), "T", 5),
        (1, _day(20), _day(29), "T", 1),
        (1, _day(30), None, "T", 1),
    ]
    assert [int(row.attending_npi) for row in history.versions.orderBy("valid_from").collect()] == [7, 9, 7]
    assert history.claims.count() == len(claims) and history.claims.where("provider_valid_from is null").count() == 3


CLAIMS = "claimid bigint, patient_key string, billeddate timestamp_ntz, importdate date, totalcharges decimal(18,2)"


def _billed(n):
    return None if n is None else datetime(2022, 1, 1, n % 24) + timedelta(days=n)


def _charges(n):
    return None if n is None else D(n) / 100


def test_repeated_bills_are_all_close_pairs(spark):
    rng = random.Random(4)
    claims = [
        (i, rng.choice(["a", "b", "", None]), _billed(rng.choice([None, *range(90)])), START, _charges(rng.choice([None, -5000, 0, *range(9000, 11000, 25)])))
        for i in range(400)
    ]
    claims += [(1000, "c", _billed(0), START, D("95.00")), (1001, "c", _billed(30), START, D("100.00")), (1002, "c", _billed(31), START, D("94.99"))]
    usable = [c for c in claims if c[1] and c[2] and (c[4] or 0) > 0]
    expected = []
    for a in usable:
        for b in usable:
            apart = abs((a[2].date() - b[2].date()).days)
            if a[0] < b[0] and a[1] == b[1] and apart <= 30 and abs(a[4] - b[4]) * 20 <= max(a[4], b[4]):
                expected.append((a[0], b[0], a[1], apart, a[4], b[4]))
    found = repeat_billing_candidates(spark.createDataFrame([*claims, *claims[:50]], CLAIMS))
    assert _rows(found) == sorted(expected, key=str) and (1000, 1001, "c", 30, D("95.00"), D("100.00")) in expected


REMITTANCES = "claimid bigint, eobpayerid string, paidamount decimal(18,2), lastmodifieddate string, claimstatuscode string"


def _matched(remittances):
    events = defaultdict(list)
    for row in {r for r in remittances if r[0] is not None}:
        reverses = row[4] == "22"
        if reverses or (row[2] or 0) > 0:
            events[row[:2]].append((row[3] == "?", row[3], reverses, row[2] is None, row[2] or D(0), row))
    found = []
    for key, own in events.items():
        standing = []
        for undated, time, reverses, _, _, row in sorted(own, key=lambda e: e[:5]):
            time = None if undated else datetime.fromisoformat(time)
            if not reverses:
                standing += [] if undated else [(time, row[2])]
            else:
                found.append((*key, time, row[2], *(standing.pop() if standing and not undated else (None, None))))
    return sorted(found, key=str)


@pytest.mark.parametrize("claims", [1, 12])
def test_each_reversal_takes_back_the_latest_payment_that_stands(spark, claims):
    rng = random.Random(claims)
    remittances = []
    for _ in range(500):
        reverses = rng.random() < 0.5
        amount = rng.choice([None, D("-10.00"), D("-20.00")] if reverses else [None, D("0.00"), D("10.00"), D("20.00"), D("30.00")])
        time = rng.choice(["?", *(f"{_day(n * 9)} 00:00:00" for n in range(40))])
        remittances.append((rng.choice([None, *range(claims)]), rng.choice([None, "", "Y"]), amount, time, "22" if reverses else rng.choice([None, "1"])))
    assert _rows(reversal_matches(spark.createDataFrame(remittances, REMITTANCES))) == _matched(remittances)


def test_reversals_of_an_empty_table(spark):
    assert reversal_matches(spark.createDataFrame([], REMITTANCES)).count() == 0


def test_episodes_equal_claims_connected_step_by_step(spark):
    rng = random.Random(8)
    claims = [(i, rng.choice(["a", "b", "c", "", None]), _billed(rng.choice([None, *range(900)])), START, _charges(rng.choice([None, 100, 250]))) for i in range(90)]
    lines = [(rng.randrange(60), _day(rng.choice([None, *range(0, 900, 3)]))) for _ in range(60)]
    expected = []
    for patient in "abc":
        care = []
        for claimid, _, billed, _, amount in (c for c in claims if c[1] == patient):
            days = [day for other, day in lines if other == claimid and day] or ([billed.date()] if billed else [])
            care += [(min(days), max(days), amount)] if days else []
        episodes = []
        for start, end, amount in sorted(care, key=lambda c: c[:2]):
            if not episodes or (start - episodes[-1][1]).days > 30:
                episodes.append([start, end, []])
            episodes[-1][1] = max(episodes[-1][1], end)
            episodes[-1][2].append(amount)
        for start, end, amounts in episodes:
            known = [a for a in amounts if a is not None]
            expected.append((patient, start, end, len(amounts), sum(known) if known else None))
    found = care_episodes(spark.createDataFrame(claims + claims[:9], CLAIMS), spark.createDataFrame(lines, "claimid bigint, servicedate date"))
    assert _rows(found) == sorted(expected, key=str) and len(expected) > 9


def test_patients_of_any_span_are_estimated_from_summaries(spark, scratch):
    rng = random.Random(2)
    claims = [(i, f"p{rng.randrange(4000)}", datetime(2022, rng.choice([1, 2, 4, 5]), 9), START, None) for i in range(9000)]
    claims += [(1, None, datetime(2023, 1, 1), START, None), (1, "", datetime(2023, 1, 1), START, None), (1, "p", None, START, None)]
    summaries = write_patient_summaries(spark, spark.createDataFrame(claims, CLAIMS), scratch)
    found = {row[:2]: row[2] for row in _rows(patients_by_any_period(summaries))}
    months = [date(2022, m, 1) for m in (1, 2, 4, 5)]
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for (first, last), estimate in found.items():
        exact = len({c[1] for c in claims if c[1] and c[2] and first.month <= c[2].month <= last.month and c[2].year == 2022})
        assert abs(estimate - exact) <= 0.05 * exact
