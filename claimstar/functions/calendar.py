"""Calendar attributes of a date, as the date dimension stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimstar.functions.columns import as_column


def weekday_number(col: Column | str) -> Column:
    """0 for Sunday up to 6 for Saturday (Spark's ``dayofweek`` starts at 1)."""
    return (F.dayofweek(as_column(col)) - 1).cast("int")


def weekday_name(col: Column | str) -> Column:
    """Full English day name, such as 'Sunday'."""
    return F.date_format(as_column(col), "EEEE")


def month_name(col: Column | str) -> Column:
    """Full English month name, such as 'January'."""
    return F.date_format(as_column(col), "MMMM")


def iso_week(col: Column | str) -> Column:
    """ISO-8601 week number: 2022-01-02 is in week 52, like 2021-12-31."""
    return F.weekofyear(as_column(col))


def calendar_columns(col: Column | str) -> dict[str, Column]:
    """Every calendar attribute of the date dimension, keyed by column name."""
    d = as_column(col)
    return {
        "day": F.dayofmonth(d),
        "weekday": weekday_number(d),
        "weekday_name": weekday_name(d),
        "month": F.month(d),
        "month_name": month_name(d),
        "year": F.year(d),
        "week": iso_week(d),
        "quarter": F.quarter(d),
    }
