"""Table replacement, commit records, the warehouse build and dashboard publishing."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from helpers import rows_of

from claimstar.plans import warehouse
from claimstar.sources import MissingColumnError, TableStore, read_sources


def test_replace_keeps_exact_rows_and_hides_the_earlier_table(spark, scratch):
    store = TableStore(spark, scratch)
    rows = [(1, "a"), (1, "a"), (None, None)]
    store.replace(spark.createDataFrame([(9, "old")], "k bigint, s string"), "t")
    back = store.replace(spark.createDataFrame(rows, "k bigint, s string"), "t")
    assert rows_of(back.collect()) == rows_of(rows)
    assert back.dtypes == [("k", "bigint"), ("s", "string")]


def test_uncommitted_write_is_invisible(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace(spark.createDataFrame([(1,)], "k int"), "t")
    store.write(spark.createDataFrame([(2,), (3,)], "k int"), "t", commit=False)
    assert [r.k for r in store.read("t").collect()] == [1]


def test_one_commit_switches_several_tables(spark, scratch):
    store = TableStore(spark, scratch)
    a = store.write(spark.createDataFrame([(1,)], "k int"), "a", commit=False)
    b = store.write(spark.createDataFrame([(2,)], "k int"), "b", commit=False)
    assert store.current() == {}
    store.commit([a, b])
    assert set(store.current()) == {"a", "b"}


def test_other_tables_are_untouched(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace(spark.createDataFrame([(1,)], "k int"), "keep")
    store.replace(spark.createDataFrame([(2,)], "k int"), "other")
    store.replace(spark.createDataFrame([(3,)], "k int"), "other")
    assert [r.k for r in store.read("keep").collect()] == [1]


@pytest.fixture(scope="module")
def built(spark, data_root, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("warehouse"))
    sources = read_sources(spark, str(data_root / "sf0.001"))
    first = warehouse.build_warehouse(spark, sources, target)
    return target, sources, first


def test_build_writes_six_tables_and_drops_staging(built):
    target, _, first = built
    counts = {r.table_name: r.row_count for r in first.tables.collect()}
    assert set(counts) == {"dim_date", "dim_provider", "dim_facility", "dim_patient", "dim_payer", "fact_claims"}
    assert os.listdir(os.path.join(target, "_staging")) == []
    checks = {(r.check, r.metric) for r in first.checks.collect()}
    assert ("reconcile", "staging_claims") in checks and len(checks) == 13


def test_rebuild_gives_the_same_tables(spark, built):
    target, sources, _ = built
    before = warehouse.read_star(spark, target)
    before_rows = {name: rows_of(df.collect()) for name, df in before.tables().items()}
    warehouse.build_warehouse(spark, sources, target)
    after = warehouse.read_star(spark, target)
    for name, df in after.tables().items():
        assert rows_of(df.collect()) == before_rows[name], name


def test_interrupted_build_leaves_committed_tables(spark, built):
    target, sources, _ = built
    before = {name: v.path for name, v in TableStore(spark, target).current().items()}
    broken = dict(sources)
    broken["eobdetail"] = sources["eobdetail"].drop("lastmodifieddate")
    with pytest.raises(MissingColumnError, match="eobdetail.*lastmodifieddate"):
        warehouse.build_warehouse(spark, broken, target)
    after = {name: v.path for name, v in TableStore(spark, target).current().items()}
    assert after == before


@pytest.mark.parametrize("step", ["weighted_fact_rows", "Star", "validate_star"])
def test_a_build_that_fails_midway_leaves_the_old_star(spark, built, monkeypatch, step):
    """After the dimensions, after the fact, and during the checks."""
    target, sources, _ = built
    before = warehouse.read_star(spark, target)
    rows = {name: rows_of(df.collect()) for name, df in before.tables().items()}
    paths = {name: v.path for name, v in TableStore(spark, target).current().items()}

    def fail(*args, **kwargs):
        raise RuntimeError("stopped for the test")

    dropped = []
    drop = TableStore.drop_staging
    with monkeypatch.context() as patched:
        patched.setattr(warehouse, step, fail)
        patched.setattr(TableStore, "drop_staging", lambda self: (drop(self), dropped.append(1)))
        with pytest.raises(RuntimeError, match="stopped for the test"):
            warehouse.build_warehouse(spark, sources, target)
    assert dropped and {name: v.path for name, v in TableStore(spark, target).current().items()} == paths
    warehouse.build_warehouse(spark, sources, target)
    assert {name: rows_of(df.collect()) for name, df in warehouse.read_star(spark, target).tables().items()} == rows


def test_the_stored_star_answers_sql_by_table_name(spark, built, tmp_path):
    _, sources, _ = built
    warehouse.build_warehouse(spark, sources, str(tmp_path / "unique"), unique=True)
    warehouse.register_star(spark, str(tmp_path / "unique"))
    assert spark.sql("select count(*) from fact_claims").first()[0] == sources["claimdetail"].count()
    assert spark.sql("select 1 from fact_claims f join dim_payer p on f.payer_id = p.dim_payer_id").count() > 0


def test_publish_dashboard_writes_six_reports(spark, built):
    target, _, _ = built
    published = {r.report: r.row_count for r in warehouse.publish_dashboard(spark, target).collect()}
    assert len(published) == 6
    store = TableStore(spark, target)
    for name, rows in published.items():
        assert store.read(name).count() == rows


def test_stored_fact_files_hold_contiguous_id_ranges(spark, built):
    target, _, _ = built
    path = TableStore(spark, target).current()["fact_claims"].path
    ranges = []
    for f in glob.glob(f"{path}/*.parquet"):
        ids = pq.read_table(f, columns=["fact_claim_id"]).column(0).to_pylist()
        if ids:
            assert ids == sorted(ids)
            ranges.append((ids[0], ids[-1]))
    ranges.sort()
    assert ranges[0][0] == 1
    assert all(a[1] + 1 == b[0] for a, b in zip(ranges, ranges[1:]))
