"""The command line builds, publishes and runs jobs with the current session."""

from __future__ import annotations

from helpers import rows_of

from claimstar import jobs
from claimstar.__main__ import job_names, main
from claimstar.sources import TableStore


def test_build_then_publish(spark, data_root, tmp_path, capsys):
    target = str(tmp_path / "warehouse")
    assert main(["build", str(data_root / "sf0.001"), target], spark=spark) == 0
    assert main(["compare", target, target, str(tmp_path / "changes")], spark=spark) == 0
    assert main(["publish", target], spark=spark) == 0
    current = TableStore(spark, target).current()
    assert {"fact_claims", "dim_date", "charges_by_region", "paid_vs_charged"} <= set(current)
    assert "fact_claims" in capsys.readouterr().out


def test_run_writes_the_job_result(spark, data_root, tmp_path):
    output = str(tmp_path / "out")
    assert main(["run", "dim_payer", str(data_root / "odd"), output], spark=spark) == 0
    expected = jobs.dim_payer(spark, str(data_root / "odd")).collect()
    assert rows_of(spark.read.parquet(output).collect()) == rows_of(expected)


def test_lists_every_job(capsys):
    assert main(["jobs"]) == 0
    listed = capsys.readouterr().out
    assert all(f"{name}:" in listed for name in job_names())
    assert "fact_claims" in job_names() and "build_claims_star" in job_names()
