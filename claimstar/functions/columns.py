"""Small column helpers shared by the readers and builders."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """A column given by name or already a column."""
    return F.col(col) if isinstance(col, str) else col


def exact(name: str) -> Column:
    """The column named exactly ``name``, even when the name holds dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_default(col: Column | str, default) -> Column:
    """Replace NULL only; empty text and zero stay as they are."""
    return F.coalesce(as_column(col), F.lit(default))


def ascending(cols: Iterable[str]) -> list[Column]:
    """Ascending sort order with NULL last, the tie-break order of every build."""
    return [exact(c).asc_nulls_last() for c in cols]


def newest_first(col: Column | str, nulls: str = "first") -> Column:
    """Descending recency order.

    ``nulls="first"`` treats a missing or unreadable value as newer than any
    value; ``nulls="last"`` treats it as older.
    """
    if nulls not in ("first", "last"):
        raise ValueError("nulls must be 'first' or 'last'")
    c = as_column(col)
    return c.desc_nulls_first() if nulls == "first" else c.desc_nulls_last()


def count_where(predicate: Column) -> Column:
    """Rows where the predicate holds; NULL over no rows, like SQL ``SUM(CASE ...)``."""
    return F.sum(F.when(predicate, 1).otherwise(0)).cast("long")
