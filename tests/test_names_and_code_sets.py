"""Spellings of payer names and frequent sets of revenue codes against plain Python versions. All rows are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

from claimstar.plans.charges import revenue_code_sets
from claimstar.plans.payers import payer_name_variants


def _edits(a, b):
    above = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        above = row
    return above[-1]


def test_name_variants_are_all_pairs_within_two_edits(spark):
    rng = random.Random(6)
    names = ["".join(rng.choices("ab ", k=rng.randrange(9))) for _ in range(150)] + ["Blue Cross", "BLUE  CROS", "blu cros\t", "Bleu Cross", None, "x" * 300, "x" * 298]
    counts = Counter(re.sub(r"\s+", " ", name.strip()).lower() for name in names if name and name.strip())
    expected = {(a, b, _edits(a, b), counts[a], counts[b]) for a, b in combinations(sorted(counts), 2) if abs(len(a) - len(b)) < 3 and _edits(a, b) < 3}
    found = [tuple(row) for row in payer_name_variants(spark.createDataFrame([(n,) for n in names], "eobpayername string")).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert payer_name_variants(spark.createDataFrame([], "eobpayername string")).count() == 0


def test_code_sets_are_all_frequent_ones(spark):
    rng = random.Random(9)
    lines = [(claim, rng.choice(["250", "0250 ", "0300", "0450", "0999", "1", None, " "])) for claim in range(50) for _ in range(rng.randrange(6))]
    lines += [(60, "7001"), (60, "7002"), (None, "0250"), (None, "0300")]
    claims = {}
    for claim, code in lines:
        if claim is not None and code and code.strip():
            claims.setdefault(claim, set()).add(code.strip().zfill(4))
    counts = Counter(",".join(s) for codes in claims.values() for n in range(2, len(codes) + 1) for s in combinations(sorted(codes), n))
    expected = {(codes, codes.count(",") + 1, n) for codes, n in counts.items() if 50 * n >= len(claims)}
    found = {tuple(row) for row in revenue_code_sets(spark.createDataFrame(lines, "claimid bigint, revenuecode string")).collect()}
    assert found == expected and ("7001,7002", 2, 1) in found
    assert revenue_code_sets(spark.createDataFrame([], "claimid bigint, revenuecode string")).count() == 0
