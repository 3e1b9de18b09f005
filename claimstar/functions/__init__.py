"""Column expressions: lenient parsing, defaults, recency order and calendar parts."""

from claimstar.functions.calendar import calendar_columns, iso_week, month_name, weekday_name, weekday_number
from claimstar.functions.columns import as_column, ascending, count_where, exact, newest_first, with_default
from claimstar.functions.parsing import (
    ISO_TIME_PATTERN,
    NUMBER_PATTERN,
    iso_timestamp,
    lenient_number,
    lenient_timestamp,
    reads_as_iso_time,
    reads_as_number,
    trimmed,
)

__all__ = [
    "ISO_TIME_PATTERN",
    "NUMBER_PATTERN",
    "as_column",
    "ascending",
    "calendar_columns",
    "count_where",
    "exact",
    "iso_timestamp",
    "iso_week",
    "lenient_number",
    "lenient_timestamp",
    "month_name",
    "newest_first",
    "reads_as_iso_time",
    "reads_as_number",
    "trimmed",
    "weekday_name",
    "weekday_number",
    "with_default",
]
