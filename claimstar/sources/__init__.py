"""Reading the claim sources, stored tables and scratch locations."""

from claimstar.sources.locations import ensure_checkpoint_dir, scratch_path
from claimstar.sources.store import TableStore, TableVersion, read_parquet, write_counted
from claimstar.sources.tables import (
    CHARGES,
    CLAIMS,
    FACILITIES,
    REMITTANCES,
    REQUIRED_COLUMNS,
    SOURCE_TABLES,
    MissingColumnError,
    describe_sources,
    lower_case_columns,
    preview,
    read_source,
    read_sources,
    require_columns,
    source,
    source_path,
)

__all__ = [
    "CHARGES",
    "CLAIMS",
    "FACILITIES",
    "REMITTANCES",
    "REQUIRED_COLUMNS",
    "SOURCE_TABLES",
    "MissingColumnError",
    "TableStore",
    "TableVersion",
    "describe_sources",
    "ensure_checkpoint_dir",
    "lower_case_columns",
    "preview",
    "read_parquet",
    "read_source",
    "read_sources",
    "require_columns",
    "scratch_path",
    "source",
    "source_path",
    "write_counted",
]
