"""Charges among similar claims and the steps of claims against plain Python versions. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal as D

from claimstar.plans.charges import claims_against_peers
from claimstar.plans.paths import STEPS, claim_process_paths

FACILITIES = (
    "providerid bigint, bedsize int, hospitaltype string, teachingstatus string, region string, geographicclassification string, facilityzip string"
)


def test_each_claim_is_placed_among_its_peers(spark):
    rng = random.Random(3)
    kinds = {1: "Acute", 2: "acute", 3: None}
    day = datetime(2022, 1, 1)
    claims = [
        (i, rng.choice([None, 1, 2, 3, 4]), rng.choice([" 01", "1", "2", "x", None]), day, day.date(), rng.choice([None, *(D(n) / 4 for n in range(-4000, 20000, 999))]))
        for i in range(300)
    ]
    groups = defaultdict(list)
    peers_of = lambda c: (kinds.get(c[1]) or "unknown", int(c[2]) if c[2] and c[2].strip().isdigit() else 0)
    for claim in (c for c in claims if c[5] is not None):
        groups[peers_of(claim)].append(claim[5])
    expected = {}
    for claim in (c for c in claims if c[5] is not None):
        own = sorted(groups[peers_of(claim)])
        expected[claim[0]] = (*peers_of(claim), claim[5], len(own), own[(len(own) - 1) // 2], sum(x <= claim[5] for x in own) / len(own))
    schema = "claimid bigint, providerid bigint, admissiontype string, billeddate timestamp_ntz, importdate date, totalcharges decimal(18,2)"
    facilities = spark.createDataFrame([(i, None, kind, None, None, None, None) for i, kind in kinds.items()], FACILITIES)
    found = claims_against_peers(spark.createDataFrame(claims + claims[:20], schema), facilities).collect()
    assert {row[0]: tuple(row)[1:] for row in found} == expected and len(found) == len(expected)


def test_claims_are_counted_by_the_steps_they_take(spark):
    rng = random.Random(5)
    day = lambda: rng.choice([None, *(date(2022, 1, 1) + timedelta(days=n) for n in range(4))])
    claims = [(rng.choice([None, *range(80)]), day()) for _ in range(150)]
    lines = [(rng.randrange(90), day()) for _ in range(60)]
    remittances = [(rng.randrange(90), rng.choice([None, "1", "4", "22"]), rng.choice([None, D("0.00"), D("5.00")]), day()) for _ in range(120)]
    steps = defaultdict(lambda: defaultdict(list))
    for name, rows in (("billing", claims), ("service", lines)):
        for claim, when in rows:
            steps[claim][name] += [when] if when else []
    for claim, status, paid, when in remittances:
        name = {"4": "denial", "22": "reversal"}.get(status) or ("payment" if paid else None)
        if name and when:
            steps[claim][name].append(when)
    paths = defaultdict(list)
    for claim in {c for c, _ in claims if c is not None}:
        taken = sorted((min(days), STEPS.index(name)) for name, days in steps[claim].items() if days)
        paths[" > ".join(STEPS[i] for _, i in taken)].append((taken[-1][0] - taken[0][0]).days if taken else None)
    expected = {(path, len(days), None if path == "" else sorted(days)[(len(days) - 1) // 2]) for path, days in paths.items()}
    timed = [(c, None if d is None else datetime(d.year, d.month, d.day, 7)) for c, d in claims]
    texts = [(c, s, p, str(d)) for c, s, p, d in remittances]
    found = claim_process_paths(
        spark.createDataFrame(timed, "claimid bigint, billeddate timestamp_ntz"),
        spark.createDataFrame(lines, "claimid bigint, servicedate date"),
        spark.createDataFrame(texts, "claimid bigint, claimstatuscode string, paidamount decimal(18,2), lastmodifieddate string"),
    )
    assert {tuple(row) for row in found.collect()} == expected
