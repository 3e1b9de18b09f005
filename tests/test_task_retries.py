"""Numbering and the fact build survive failed task attempts.

Runs in a separate process whose local master retries failed tasks
(``local[4,3]``). A test-only Python UDF fails the first attempt of one input
task, so Spark recomputes that part of the input; the numbers must still run
1..N without gaps and match a build without failures.
"""

from __future__ import annotations

import json
import os
import subprocess
import sys
import textwrap
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]

SCRIPT = textwrap.dedent(
    """
    import json, sys, tempfile
    sys.path.insert(0, sys.argv[1])
    from pyspark import TaskContext
    from pyspark.sql import SparkSession, functions as F
    spark = (SparkSession.builder.master("local[4,3]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4").getOrCreate())
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp())
    from claimstar.operators import number_rows
    from claimstar.plans.fact import build_star
    from claimstar.sources import read_sources

    def fail_first_attempt(value):
        ctx = TaskContext.get()
        if ctx.partitionId() == 1 and ctx.attemptNumber() == 0:
            raise RuntimeError("made-up failure of a first task attempt")
        return value

    flaky = F.udf(fail_first_attempt, "bigint")
    rows = spark.range(0, 5000, numPartitions=4).select((F.col("id") % 97).alias("k"))
    numbered = number_rows(rows.select(flaky("k").alias("k")), ["k"], "n")
    ids = sorted(r.n for r in numbered.collect())

    s = read_sources(spark, sys.argv[2])
    claims = s["claimdetail"].repartition(4).withColumn("claimid", flaky("claimid"))
    fact = build_star(claims, s["claimchargedetail"], s["eobdetail"], s["facilitydetail"]).fact_claims
    clean = build_star(s["claimdetail"], s["claimchargedetail"], s["eobdetail"], s["facilitydetail"]).fact_claims
    same = sorted(map(tuple, fact.collect()), key=str) == sorted(map(tuple, clean.collect()), key=str)

    from claimstar.plans import warehouse
    target = tempfile.mkdtemp()
    built = warehouse.build_warehouse(spark, dict(s, claimdetail=claims), target)
    counted = {r.table_name: r.row_count for r in built.tables.collect()}
    stored = {name: df.count() for name, df in warehouse.read_star(spark, target).tables().items()}
    counts_ok = counted == stored and counted["fact_claims"] == clean.count()
    print(json.dumps({"ids_ok": ids == list(range(1, 5001)), "fact_same": same, "counts_ok": counts_ok}))
    """
)


def test_numbering_survives_failed_task_attempts(data_root, tmp_path):
    script = tmp_path / "retries.py"
    script.write_text(SCRIPT)
    done = subprocess.run(
        [sys.executable, str(script), str(ROOT), str(data_root / "sf0.001")],
        capture_output=True,
        text=True,
        timeout=600,
        env=dict(os.environ),
    )
    assert done.returncode == 0, done.stderr[-3000:]
    assert done.stderr.count("made-up failure of a first task attempt") >= 3
    result = json.loads(done.stdout.strip().splitlines()[-1])
    assert result == {"ids_ok": True, "fact_same": True, "counts_ok": True}
