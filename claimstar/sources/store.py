"""Tables stored as Parquet under one root folder, replaced as a whole.

A write never touches what readers see. Each write goes to a fresh folder
``<root>/<name>/data/<version>``; a table changes only when a commit record,
written after all its data files, names the new version. Readers follow the
newest commit record of each table, so

* a failed or interrupted write is never read, not even in part;
* several tables can be replaced together by one commit record, which is how
  a warehouse build publishes its six tables at once, as its completion marker;
* an earlier version is never deleted by a later run, only no longer read.

Commit records are one small JSON file per commit under ``<root>/_commits``,
written by a single-task Spark job, so the file appears whole or not at all.
Staging snapshots of one run live under ``<root>/_staging/<run>`` and are the
only folders this module removes, and only from the run that made them.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimstar.operators.ranking import latest_per_key

COMMIT_SCHEMA = (
    "table_name string, version string, path string, row_count bigint, table_schema string, "
    "committed_at bigint, commit_id string"
)


@dataclass(frozen=True)
class TableVersion:
    """One stored version of a table: where it is, its rows and its schema (as JSON).

    ``path`` has a line for each folder. A table written in parts has one for each part.
    """

    name: str
    version: str
    path: str
    row_count: int
    schema: str | None = None

    @property
    def folders(self) -> list[str]:
        return self.path.split("\n")


def read_parquet(spark: SparkSession, path: str | list[str], schema: str | StructType | None = None) -> DataFrame:
    """Read Parquet written by this library; a known schema spares Spark the job that infers it."""
    paths = [path] if isinstance(path, str) else path
    if schema is None:
        return spark.read.parquet(*paths)
    struct = StructType.fromJson(json.loads(schema)) if isinstance(schema, str) else schema
    return spark.read.schema(struct).parquet(*paths)


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet to a new folder and return the rows written, counted during the write."""
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return int(obs.get["rows"])


class TableStore:
    """Named tables under ``root``; see the module notes for the commit protocol."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = uuid.uuid4().hex
        self._made: set[str] = set()

    # writing -----------------------------------------------------------
    def write(self, df: DataFrame, name: str, *, commit: bool = True) -> TableVersion:
        """Store ``df`` as a new version of ``name``; visible once committed."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        path = f"{self.root}/{name}/data/{version}"
        rows = write_counted(df, path)
        written = TableVersion(name, version, path, rows, df.schema.json())
        if commit:
            self.commit([written])
        return written

    def write_parts(self, df: DataFrame, name: str, part: str, previous: TableVersion | None = None) -> TableVersion:
        """Store ``df`` in a folder for each value of ``part``, in place of the same parts of ``previous``.

        The other parts of ``previous`` belong to the new version as they are. ``part``
        is no column of the table. The version is not committed.
        """
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        root = f"{self.root}/{name}/data/{version}"
        df.write.partitionBy(part).parquet(root)
        parts = self.spark.read.schema(df.schema).parquet(root).select(part).distinct().collect()
        folders = {folder.rsplit("/", 1)[-1]: folder for folder in (previous.folders if previous else [])}
        folders |= {f"{part}={row[0]}": f"{root}/{part}={row[0]}" for row in parts}
        # A table without any part is read as the empty folder.
        kept = [folder for key, folder in folders.items() if key.startswith(f"{part}=")] or [root]
        schema = df.drop(part).schema
        rows = self.spark.read.schema(schema).parquet(*kept).count()
        return TableVersion(name, version, "\n".join(kept), rows, schema.json())

    def write_all(self, frames: Mapping[str, DataFrame]) -> dict[str, TableVersion]:
        """Write several tables as uncommitted versions, submitting the jobs concurrently.

        Independent writes of small tables leave most of the cluster idle when
        run one after another; submitted together they share it.
        """
        return _concurrently({name: (lambda df=df, name=name: self.write(df, name, commit=False)) for name, df in frames.items()})

    def commit(self, versions: list[TableVersion]) -> None:
        """Make all ``versions`` current at once with a single commit record."""
        stamp = time.time_ns()
        commit_id = uuid.uuid4().hex
        rows = [(v.name, v.version, v.path, v.row_count, v.schema, stamp, commit_id) for v in versions]
        record = self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
        record.write.json(f"{self.root}/_commits/{stamp:020d}-{commit_id}")

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` by ``df`` and return the stored rows as read back."""
        self.write(df, name)
        return self.read(name)

    # reading -----------------------------------------------------------
    def current(self) -> dict[str, TableVersion]:
        """The committed version of every table, from the newest commit naming it."""
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits/*")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return {}
        newest = latest_per_key(log, ["table_name"], [F.desc("committed_at"), F.desc("commit_id")])
        return {
            r.table_name: TableVersion(r.table_name, r.version, r.path, r.row_count, r.table_schema)
            for r in newest.collect()
        }

    def read_version(self, version: TableVersion) -> DataFrame:
        """The rows of one stored version, committed or not."""
        return read_parquet(self.spark, version.folders, version.schema)

    def read_parts(self, version: TableVersion, part: str, values: Sequence[object]) -> DataFrame:
        """The rows of some parts of a version written with :meth:`write_parts`."""
        wanted = {f"{part}={value}" for value in values}
        folders = [folder for folder in version.folders if folder.rsplit("/", 1)[-1] in wanted]
        if folders:
            return read_parquet(self.spark, folders, version.schema)
        return self.spark.createDataFrame([], StructType.fromJson(json.loads(version.schema)))

    def read(self, name: str) -> DataFrame:
        """The committed version of table ``name``."""
        versions = self.current()
        if name not in versions:
            raise KeyError(f"no committed table {name} under {self.root}")
        return self.read_version(versions[name])

    # staging -----------------------------------------------------------
    def staging_path(self, name: str) -> str:
        """A folder for this run's intermediate data, removed with its staging snapshots."""
        self._made.add(f"{self.root}/_staging/{self.run_id}")
        return f"{self.root}/_staging/{self.run_id}/{name}"

    def stage(self, df: DataFrame, name: str) -> tuple[DataFrame, int]:
        """Snapshot ``df`` for this run only; returns the snapshot and its row count."""
        path = self.staging_path(name)
        rows = write_counted(df, path)
        return read_parquet(self.spark, path, df.schema), rows

    def stage_all(self, frames: Mapping[str, DataFrame]) -> dict[str, tuple[DataFrame, int]]:
        """Snapshot several sources for this run, concurrently."""
        return _concurrently({name: (lambda df=df, name=name: self.stage(df, name)) for name, df in frames.items()})

    def drop_staging(self) -> None:
        """Remove this run's staging snapshots, and nothing else."""
        for path in sorted(self._made):
            _delete_folder(self.spark, path)
        self._made.clear()


def _concurrently(tasks: Mapping[str, object]) -> dict:
    """Run the zero-argument callables in driver threads, each submitting its own Spark jobs."""
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def _delete_folder(spark: SparkSession, path: str) -> None:
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
