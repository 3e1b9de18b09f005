"""DuckDB spellings of the lenient readers, for the reference SQL of each query.

The reference SQL states in plain SQL what each query returns, over tables
named like the sources. These fragments mirror :mod:`claimstar.functions.parsing`.
"""

from __future__ import annotations


def number_sql(col: str) -> str:
    """DuckDB: text read as decimal(38,0), NULL when it is not a number."""
    text = rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
        f"THEN TRY_CAST({text} AS DECIMAL(38,0)) END)"
    )


def iso_time_sql(col: str) -> str:
    """DuckDB: ISO text read as a timestamp, NULL for any other text."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?"
    return f"(CASE WHEN regexp_full_match({col}, '{pattern}') THEN TRY_CAST({col} AS TIMESTAMP) END)"
