"""claimstar: a claims star schema, its checks and reports, as Spark DataFrame jobs.

Entry points:

* :mod:`claimstar.plans.warehouse`: ``build_warehouse`` (full refresh of the six
  star tables under a target folder, with checks and an atomic commit),
  ``read_star`` and ``publish_dashboard``.
* :mod:`claimstar.jobs`: one function per job, ``job(spark, source_dir)``,
  returning a DataFrame; ``python -m claimstar jobs`` lists them.
* :mod:`claimstar.streaming`: per-claim remittance totals kept current as
  remittance files arrive.
* :mod:`claimstar.operators` and :mod:`claimstar.functions`: the reusable
  pieces (latest row per key, gap-free distributed numbering, lookups with
  defaults, lenient readers, calendar attributes).
"""

__version__ = "0.1.0"
