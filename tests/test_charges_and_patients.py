"""Charges per revenue code and people behind patient keys, on rows made up for the tests."""

from __future__ import annotations

import random
from decimal import Decimal as D

from claimstar.plans.charges import charges_by_revenue_code
from claimstar.plans.patients import patient_identities

CHARGES = "claimid bigint, revenuecode string, charges decimal(18,2)"
CLAIMS = "patient_key string, uniquepatient_key string"


def _rows(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_codes_are_filled_and_percentiles_are_amounts_of_the_table(spark):
    lines = [("250", D("1.00")), (" 0250", D("3.00")), ("0250\t", D("3000.00")), ("0250", None), ("0250", D("-5.00"))]
    lines += [(None, None), ("  ", None), ("12345", D("2.50"))]
    found = charges_by_revenue_code(spark.createDataFrame([(1, *line) for line in lines], CHARGES))
    assert _rows(found) == [
        ("0250", 5, D("2999.00"), D("1.00"), D("3000.00")),
        ("12345", 1, D("2.50"), D("2.50"), D("2.50")),
        ("unknown", 2, None, None, None),
    ]
    assert charges_by_revenue_code(spark.createDataFrame([], CHARGES)).count() == 0


def test_percentiles_equal_those_of_sorted_lists(spark):
    rng = random.Random(5)
    lines = [(str(1000 + rng.randrange(4)), D(rng.randrange(-200_000, 900_000, 50)) / 100) for _ in range(3000)]
    found = charges_by_revenue_code(spark.createDataFrame([(1, *line) for line in lines], CHARGES))
    expected = []
    for code in sorted({code for code, _ in lines}):
        own = sorted(amount for other, amount in lines if other == code)
        middle, high = own[(len(own) + 1) // 2 - 1], own[(9 * len(own) + 9) // 10 - 1]
        expected.append((code, len(own), sum(own), middle, high))
    assert _rows(found) == expected


def test_patient_keys_are_joined_over_any_number_of_steps(spark):
    chain = [(f"k{i:02}", f"u{i + step}") for i in range(12) for step in (0, 1)]
    others = [("b", "x"), ("a", "x"), ("a", "x"), ("A", "X"), ("x", None), ("c", ""), ("d", ""), ("", "x"), (None, "u0"), ("u0", "y")]
    rows = chain + others
    random.Random(1).shuffle(rows)
    people = dict(_rows(patient_identities(spark.createDataFrame(rows, CLAIMS))))
    alone = {key: key for key in ("A", "c", "d", "x", "u0")}
    assert people == {f"k{i:02}": "k00" for i in range(12)} | {"a": "a", "b": "a"} | alone
    assert patient_identities(spark.createDataFrame([], CLAIMS)).count() == 0
