"""The four claim sources: names, required columns, reading and inspection."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

CLAIMS = "claimdetail"
CHARGES = "claimchargedetail"
REMITTANCES = "eobdetail"
FACILITIES = "facilitydetail"
SOURCE_TABLES = (CLAIMS, CHARGES, REMITTANCES, FACILITIES)

# Columns the builds read from each source; other columns are carried along.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    CLAIMS: (
        "claimid",
        "providerid",
        "patient_key",
        "uniquepatient_key",
        "billeddate",
        "importdate",
        "totalcharges",
        "estamtdue",
        "attendingphysiciannpi",
        "renderingprovidernpi",
        "attendingphysiciantaxonomy",
        "admissiontype",
        "admissionsource",
    ),
    CHARGES: ("claimid", "units"),
    REMITTANCES: ("claimid", "eobpayerid", "eobpayername", "paidamount", "totaladjustmentamount", "lastmodifieddate"),
    FACILITIES: (
        "providerid",
        "bedsize",
        "hospitaltype",
        "teachingstatus",
        "region",
        "geographicclassification",
        "facilityzip",
    ),
}


class MissingColumnError(ValueError):
    """A source lacks a column that the builds read."""


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case; identifiers match regardless of case."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"columns collide when lower-cased: {df.columns}")
    return df.toDF(*lowered)


def require_columns(df: DataFrame, table: str) -> DataFrame:
    """Fail with the table and column name when a required column is missing."""
    present = set(df.columns)
    for col in REQUIRED_COLUMNS.get(table, ()):
        if col not in present:
            raise MissingColumnError(f"source table {table} lacks required column {col}")
    return df


def source(df: DataFrame, table: str) -> DataFrame:
    """A source as the builds expect it: lower-case names, required columns present."""
    return require_columns(lower_case_columns(df), table.lower())


def source_path(source_dir: str, table: str) -> str:
    """Where a source table lies in a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read ``<source_dir>/<table>.parquet`` as a checked source."""
    return source(spark.read.parquet(source_path(source_dir, table)), table)


def read_sources(spark: SparkSession, source_dir: str, tables=SOURCE_TABLES) -> dict[str, DataFrame]:
    """The named sources from a folder of Parquet tables, keyed by table name.

    Opening a Parquet table runs a small Spark job to read its schema; the
    tables are opened concurrently.
    """
    tables = list(tables)
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        opened = pool.map(lambda t: read_source(spark, source_dir, t), tables)
        return dict(zip(tables, opened))


def preview(df: DataFrame, n: int = 10, columns=None) -> DataFrame:
    """Up to ``n`` rows of a table, any ``n``; which rows is left to Spark."""
    picked = df.select(*columns) if columns else df
    return picked.limit(n)


def describe_sources(spark: SparkSession, sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each source: table, 1-based position, name and Spark SQL type.

    Reads only the stored schemas, never the rows.
    """
    rows = [
        (table.lower(), i, field.name.lower(), field.dataType.simpleString())
        for table, df in sources.items()
        for i, field in enumerate(df.schema.fields, start=1)
    ]
    schema = "source_table string, ordinal int, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)


# Reference SQL (DuckDB) -------------------------------------------------

# Columns of the four sources from DuckDB's catalog, with type names spelled as Spark SQL spells them.
DESCRIBE_SOURCES_SQL = """
SELECT lower(table_name) AS source_table,
       CAST(ordinal_position AS INTEGER) AS ordinal,
       lower(column_name) AS column_name,
       CASE data_type
         WHEN 'BIGINT' THEN 'bigint'
         WHEN 'INTEGER' THEN 'int'
         WHEN 'SMALLINT' THEN 'smallint'
         WHEN 'TINYINT' THEN 'tinyint'
         WHEN 'VARCHAR' THEN 'string'
         WHEN 'DATE' THEN 'date'
         WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
         WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
         WHEN 'DOUBLE' THEN 'double'
         WHEN 'FLOAT' THEN 'float'
         WHEN 'BOOLEAN' THEN 'boolean'
         ELSE lower(replace(data_type, ' ', ''))
       END AS data_type
FROM information_schema.columns
WHERE lower(table_name) IN ('claimdetail', 'claimchargedetail', 'eobdetail', 'facilitydetail')
"""
