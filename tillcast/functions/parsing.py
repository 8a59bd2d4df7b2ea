"""Strict text parsing for raw extracts.

ANSI mode makes ``cast`` and ``to_date`` raise on bad input, so every parser here is built from
``try_`` functions behind a pattern check: an unreadable value becomes NULL instead of failing the
job, and values that the lenient parsers would accept (``NaN``, ``Infinity``, one-digit days) are
refused by the pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

# Text that reads as a signed decimal number, optionally with an exponent: 12, -3.5, .5, 1.13e+02.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Day-first dates with two-digit day and month and a four-digit year: 08-11-2017.
DAY_FIRST_PATTERN = r"^\d{2}-\d{2}-\d{4}$"
DAY_FIRST_FORMAT = "dd-MM-yyyy"
# White space removed around values: space, tab, line feed, carriage return, form feed and
# vertical tab.
WHITE_SPACE = " \t\n\r\f\x0b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def strict_date(c: Column | str, fmt: str = DAY_FIRST_FORMAT,
                pattern: str = DAY_FIRST_PATTERN, already_stripped: bool = False) -> Column:
    """Parse a date written exactly as ``fmt``; anything else, or an impossible day, is NULL."""
    s = _col(c) if already_stripped else stripped(c)
    return F.when(s.rlike(pattern), F.try_to_date(s, fmt))


def finite_or_null(c: Column | str) -> Column:
    """NaN and infinities become NULL; other values are kept."""
    x = _col(c)
    # NaN sorts above infinity, so one comparison refuses both.
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def decimal_number(c: Column | str, already_stripped: bool = False) -> Column:
    """Read text as a finite double when it is a plain decimal number; otherwise NULL."""
    s = _col(c) if already_stripped else stripped(c)
    return finite_or_null(F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double")))


def number_or_zero(c: Column | str, data_type: DataType) -> Column:
    """Coerce a column to double: numbers keep their value, text is read as a decimal number,
    and NULL, NaN, infinite or unreadable values become 0."""
    x = _col(c)
    if isinstance(data_type, StringType):
        value = decimal_number(x)
    elif isinstance(data_type, NumericType):
        value = finite_or_null(x.cast("double"))
    else:
        value = F.lit(None).cast("double")
    return F.coalesce(value, F.lit(0.0))
