"""Stars grown from deliveries, SQL over them, amounts by every subtotal, and sources split into clean and faulty rows."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal as D

import golden
import pytest
from helpers import rows_of
from pyspark.sql import functions as F

from claimstar.plans import warehouse
from claimstar.plans.quarantine import clean_sources, quarantine_source_rows
from claimstar.plans.reports import billed_paid_adjusted_cube
from claimstar.sources import CHARGES, CLAIMS, FACILITIES, REMITTANCES, SOURCE_TABLES, TableStore, read_sources


def _contents(star) -> dict:
    return {name: rows_of(table.collect()) for name, table in star.tables().items()}


def _with(spark, table, *rows):
    return table.unionByName(spark.createDataFrame(rows, table.schema))


def _all_null(table, **values):
    return tuple(values.get(name) for name in table.columns)


def _apart_from_numbers(star) -> dict:
    """The contents without the numbers of facts and dates, once it is sure that these are unique and that dates are found by theirs."""
    facts, dates = star.fact_claims, star.dim_date
    assert facts.select("fact_claim_id").distinct().count() == facts.count()
    assert dates.select("dim_date_id").distinct().count() == dates.count()
    found = facts.join(dates, F.col("date_id") == F.col("dim_date_id"), "left")
    assert found.where("not full_date <=> billed_date or (date_id = 0) <> (billed_date is null)").count() == 0
    numbers = {"fact_claims": ["fact_claim_id", "date_id"], "dim_date": ["dim_date_id"]}
    return {name: rows_of(table.drop(*numbers.get(name, [])).collect()) for name, table in star.tables().items()}


@pytest.fixture(scope="module")
def rebuilt(spark, tmp_path_factory):
    """The star that one build makes of all rows."""
    target = str(tmp_path_factory.mktemp("rebuilt"))
    warehouse.build_warehouse(spark, golden.frames(spark), target, unique=True)
    return _apart_from_numbers(warehouse.read_star(spark, target))


@pytest.mark.parametrize("seed", [1, 2])
def test_any_deliveries_in_any_order_give_the_rebuilt_star(spark, rebuilt, scratch, seed):
    rng = random.Random(seed)
    portions = [defaultdict(list) for _ in range(3)]
    frames = golden.frames(spark)
    for name, table in frames.items():
        for row in table.collect():
            rng.choice(portions)[name].append(row)
    for number, portion in enumerate(portions):
        sources = {name: spark.createDataFrame(portion[name], table.schema) for name, table in frames.items()}
        star = warehouse.refresh_warehouse(spark, sources, scratch, f"part-{number}")
        again = warehouse.refresh_warehouse(spark, sources, scratch, f"part-{number}")
        assert _contents(again) == _contents(star)
    assert _apart_from_numbers(warehouse.read_star(spark, scratch)) == rebuilt


def test_a_refresh_that_stops_changes_nothing_and_can_be_repeated(spark, rebuilt, scratch, monkeypatch):
    frames = golden.frames(spark)
    late = {name: table if name == REMITTANCES else table.limit(0) for name, table in frames.items()}
    first = {name: table.limit(0) if name == REMITTANCES else table for name, table in frames.items()}
    before = _contents(warehouse.refresh_warehouse(spark, first, scratch, "first"))

    def fail(*args, **kwargs):
        raise RuntimeError("stopped for the test")

    for step in ("weighted_fact_rows", "number_fact"):
        with monkeypatch.context() as patched:
            patched.setattr(warehouse, step, fail)
            with pytest.raises(RuntimeError, match="stopped for the test"):
                warehouse.refresh_warehouse(spark, late, scratch, "late")
        assert _contents(warehouse.read_star(spark, scratch)) == before
    assert _apart_from_numbers(warehouse.refresh_warehouse(spark, late, scratch, "late")) == rebuilt
    with pytest.raises(ValueError, match="not a name"):
        warehouse.refresh_warehouse(spark, late, scratch, "../late")


def test_a_small_delivery_leaves_most_of_the_fact_untouched(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(warehouse, "PART_CLAIMS", 8)
    sources = read_sources(spark, str(data_root / "sf0.001"))
    late = sources[CLAIMS].where("claimid is not null").orderBy("claimid").select("claimid").distinct().limit(3)
    unknown = sources[FACILITIES].select("providerid").orderBy("providerid").limit(1)
    of_late = {
        name: (table.join(late, "claimid", "left_semi"), table.join(late, "claimid", "left_anti")) for name, table in sources.items() if name != FACILITIES
    }
    facilities = sources[FACILITIES]
    of_late[FACILITIES] = (facilities.join(unknown, "providerid", "left_semi"), facilities.join(unknown, "providerid", "left_anti"))
    warehouse.refresh_warehouse(spark, {name: first for name, (_, first) in of_late.items()}, scratch, "first")
    before = set(TableStore(spark, scratch).current()["fact_claims"].folders)
    star = warehouse.refresh_warehouse(spark, {name: second for name, (second, _) in of_late.items()}, scratch, "second")
    after = set(TableStore(spark, scratch).current()["fact_claims"].folders)
    assert len(before) > 20 and len(before & after) > len(before) / 2
    warehouse.build_warehouse(spark, sources, f"{scratch}/rebuilt", unique=True)
    assert _apart_from_numbers(star) == _apart_from_numbers(warehouse.read_star(spark, f"{scratch}/rebuilt"))


def test_charges_by_specialty_in_sql(spark, scratch):
    warehouse.build_warehouse(spark, golden.frames(spark), scratch, unique=True)
    found = warehouse.query_star(spark, scratch, warehouse.CHARGES_BY_SPECIALTY)
    assert {tuple(row) for row in found.collect()} == {
        ("unknown", 2, D("300.00")),
        ("T2", 2, D("350.00")),
        ("T4", 1, D("400.00")),
        ("T5", 1, D("70.00")),
    }
    spark.range(3).createOrReplaceTempView("fact_claims")
    assert warehouse.query_star(spark, scratch, "SELECT 1 FROM FACT_CLAIMS, Dim_Payer").count() == 7 * 4
    # The caller's own view of that name is still there.
    assert spark.sql("SELECT * FROM fact_claims").count() == 3 and spark.catalog.dropTempView("fact_claims")


def test_every_source_row_is_either_clean_or_has_a_reason(spark, scratch):
    f = golden.frames(spark)
    nothing = _all_null(f[CLAIMS])
    f[CLAIMS] = _with(spark, f[CLAIMS], f[CLAIMS].first(), nothing, nothing)
    stray, line = _all_null(f[CHARGES], claimid=98), f[CHARGES].first()
    f[CHARGES] = _with(spark, f[CHARGES], stray, stray, line, line, _all_null(f[CHARGES], units="1"))
    counts = {tuple(row) for row in quarantine_source_rows(spark, f, scratch).collect()}
    assert counts == {
        (CLAIMS, "clean", 7),
        (CLAIMS, "missing_claim", 2),
        (CLAIMS, "repeated_row", 1),
        (CHARGES, "clean", 7),
        (CHARGES, "missing_claim", 1),
        (CHARGES, "unknown_claim", 3),
        (CHARGES, "repeated_row", 2),
        (REMITTANCES, "clean", 8),
        (FACILITIES, "clean", 3),
        (FACILITIES, "repeated_row", 1),
    }
    store, clean = TableStore(spark, scratch), clean_sources(spark, scratch)
    for name in SOURCE_TABLES:
        both = clean[name].unionByName(store.read(f"{name}_quarantined").drop("outcome"))
        assert rows_of(both.collect()) == rows_of(f[name].collect())
    assert warehouse.build_warehouse(spark, clean, f"{scratch}/star", unique=True).tables.count() == 6
