"""What differs between two stars, and what claims are expected to bring. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal as D
from statistics import median

import golden
from pyspark.sql import functions as F

from claimstar.plans import warehouse
from claimstar.plans.comparison import compare_stars, row_changes
from claimstar.plans.expectations import LEAST_CLAIMS, expected_payments, write_payment_levels
from claimstar.sources import CLAIMS, REMITTANCES, TableStore


def _table(spark, rng, rows):
    values = [(rng.choice([None, 1, 2, 3, 4]), rng.choice([None, "", "a", "A"])) for _ in range(rows)]
    return values, spark.createDataFrame(values, "k int, v string")


def test_rows_are_matched_one_to_one(spark):
    rng = random.Random(1)
    for rows in ((40, 30), (0, 5), (5, 0), (0, 0)):
        (before, earlier), (after, later) = (_table(spark, rng, n) for n in rows)
        gone, new = Counter(before) - Counter(after), Counter(after) - Counter(before)
        found = row_changes(earlier, later, ["k", "v"]).collect()
        assert {tuple(r.before): r.num_rows for r in found if r.change == "removed"} == gone
        assert {tuple(r.after): r.num_rows for r in found if r.change == "added"} == new
        assert not [r for r in found if r.change == "changed"]

        lost, won = (Counter(row[0] for row in rows.elements()) for rows in (gone, new))
        keyed = row_changes(earlier, later, ["k", "v"], "k").collect()
        assert Counter(r.before.k for r in keyed if r.change == "changed") == lost & won
        assert Counter(r.before.k for r in keyed if r.change == "removed") == lost - won
        assert Counter(r.after.k for r in keyed if r.change == "added") == won - lost
        assert Counter(tuple(r.before) for r in keyed if r.before) == gone and Counter(tuple(r.after) for r in keyed if r.after) == new


def test_changes_between_two_stored_stars(spark, scratch):
    later = golden.frames(spark)
    last = later[CLAIMS].agg(F.max("billeddate")).first()[0]
    earlier = {**later, CLAIMS: later[CLAIMS].where(F.coalesce(F.col("billeddate") < last, F.lit(True))), REMITTANCES: later[REMITTANCES].limit(0)}
    stars = []
    for name, sources in (("earlier", earlier), ("later", later)):
        warehouse.build_warehouse(spark, sources, f"{scratch}/{name}", unique=True)
        stars.append(warehouse.read_star(spark, f"{scratch}/{name}"))
    found = {row.table_name: tuple(row)[1:] for row in compare_stars(spark, *stars, f"{scratch}/changes").collect()}

    expected = {}
    for name in stars[0].tables():
        numbers = {"dim_date": ["dim_date_id"], "fact_claims": ["fact_claim_id", "date_id"]}.get(name, [])
        old, new = ([tuple(row) for row in star.tables()[name].drop(*numbers).collect()] for star in stars)
        same = (Counter(old) & Counter(new)).total()
        changed = 0 if name == "fact_claims" else len({row[0] for row in old} & {row[0] for row in new}) - same
        expected[name] = (len(new) - same - changed, len(old) - same - changed, changed, same)
    assert found == expected and found["dim_payer"][0] > 0 and found["fact_claims"][1] > 0

    changes = TableStore(spark, f"{scratch}/changes").read("fact_claims_changes").groupBy("change").agg(F.sum("num_rows")).collect()
    assert dict(map(tuple, changes)) == {"added": found["fact_claims"][0], "removed": found["fact_claims"][1]}
    again = compare_stars(spark, stars[1], stars[1], f"{scratch}/none").collect()
    assert all(tuple(row)[1:4] == (0, 0, 0) for row in again)


CLAIM = "claimid bigint, providerid bigint, billeddate timestamp_ntz, importdate date, totalcharges decimal(18,2)"
REMITTANCE = "claimid bigint, eobpayerid string, lastmodifieddate string, paidamount decimal(18,2), totaladjustmentamount decimal(18,2)"
START = date(2023, 1, 1)


def _expected(spark, claims, remittances, target):
    claims, remittances = spark.createDataFrame(claims, CLAIM), spark.createDataFrame(remittances, REMITTANCE)
    levels = write_payment_levels(spark, claims, remittances, target, START)
    return {row.claimid: row.expected_paid for row in expected_payments(claims, levels, START).collect()}


def test_payments_are_expected_as_earlier_ones_were(spark, scratch):
    rng, share = random.Random(2), {1: 0.8, 2: 0.4, 3: 0.1}
    claims, remittances, shares = [], [], defaultdict(list)
    for claim in range(10 * LEAST_CLAIMS):
        provider = 3 if claim < 20 else rng.choice([1, 1, 2, None])  # the third provider has too few claims
        charge, late = D(rng.randrange(100, 900000)) / 100, claim % 5 == 0
        claims.append((claim, provider, datetime(2023 if late else 2022, 1, 1), None, charge))
        paid = round(charge * D(share.get(provider, 0.5) + rng.uniform(-0.1, 0.1)), 2)
        remittances += [(claim, "p", "2023-02-01", paid - 1, None), (claim, "q", None, D(1), D(5))]
        if not late:
            shares[provider].append(paid / charge)
            shares["all"].append(paid / charge)
    odd = [(9001, 1, None, D(7)), (9002, 2, datetime(2023, 5, 1), None), (9003, None, datetime(2023, 5, 1), D(-7)), (None, 1, datetime(2023, 5, 1), D(7))]
    claims += [(claim, provider, billed, None, charge) for claim, provider, billed, charge in odd]
    found = _expected(spark, claims + claims[:50], remittances, f"{scratch}/levels")

    assert found.keys() == {claim for claim, _, billed, _, _ in claims if claim is not None and billed and billed.year == 2023}
    for claim, provider, _, _, charge in claims:
        if claim in found and claim < 9000:
            known = shares[provider if provider in (1, 2) else "all"]
            assert abs(found[claim] - float(charge * median(known))) <= 0.002 * float(charge)
    assert found[9002] > 0 and found[9003] == 0

    # What is paid for the claims themselves has no influence.
    others = [(claim, payer, day, paid * (1 + 99 * (claim % 5 == 0)), moved) for claim, payer, day, paid, moved in remittances]
    assert _expected(spark, claims, others, f"{scratch}/others") == found
    assert set(_expected(spark, claims, [], f"{scratch}/nothing").values()) == {0.0}
