"""Lenient readers for numbers and times that arrive as text.

Claim extracts carry physician numbers, admission codes, billed units and
remittance times as free text. The builds read such text leniently: a value
that does not have the expected shape becomes NULL instead of failing the job.
Spark's own casts are more generous than that (they accept exponents, one-digit
months and several other spellings), so each reader first checks the shape with
a regular expression and only then casts. Everything stays a JVM expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimstar.functions.columns import as_column

# Text that reads as a number once surrounding white space is trimmed:
# an optional sign, digits and at most one decimal point, at least one digit.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"

# Text that reads as a time: ISO date, optionally a space or 'T' and a
# time of day with an optional fraction, no zone.
ISO_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?\z"
)

# White space as regular expressions know it.
_EDGE_SPACE = " \t\n\x0b\f\r"


def trimmed(col: Column | str) -> Column:
    """The text with white space removed at both ends."""
    return F.btrim(as_column(col), F.lit(_EDGE_SPACE))


def reads_as_number(col: Column | str) -> Column:
    """True when the text reads as a number, False when it does not, NULL for NULL."""
    return trimmed(col).rlike(NUMBER_PATTERN)


def lenient_number(col: Column | str, scale: int = 0) -> Column:
    """Read text as ``decimal(38, scale)``; malformed text and NULL give NULL.

    Values are rounded half away from zero to ``scale`` digits, so with the
    default scale ``'1.5'`` gives 2, ``'-2.5'`` gives -3 and ``'001'`` gives 1.
    """
    text = trimmed(col)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(f"decimal(38,{scale})"))


def reads_as_iso_time(col: Column | str) -> Column:
    """True when the text is an ISO time naming a real date and time."""
    return iso_timestamp(col).isNotNull()


def iso_timestamp(col: Column | str) -> Column:
    """Read ISO text as ``timestamp_ntz``; any other text and NULL give NULL.

    Accepted: ``YYYY-MM-DD``, optionally followed by a space or ``T`` and
    ``HH:MM:SS`` with an optional fraction. Impossible dates such as
    ``2022-02-30`` or ``0000-00-00`` give NULL.
    """
    text = as_column(col)
    return F.when(text.rlike(ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def lenient_timestamp(col: Column | str, formats: Sequence[str] = ()) -> Column:
    """ISO times, then each extra datetime pattern in turn (for example ``MM/dd/yyyy``)."""
    text = as_column(col)
    readers = [iso_timestamp(text)]
    readers += [F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz") for fmt in formats]
    return readers[0] if len(readers) == 1 else F.coalesce(*readers)
