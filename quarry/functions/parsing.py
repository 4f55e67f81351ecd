"""Strict, null-on-failure parsing of text cells.

Casts under ANSI mode raise on bad input and plain ``try_cast`` is too lenient
for delivered text (it accepts ``NaN``, ``Infinity`` and ``1e3``).  These
expressions accept exactly the documented notations and give null otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal notation: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Decimal notation with an optional exponent (1e3 is a number, NaN is not).
DECIMAL_WITH_EXPONENT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Whole numbers only.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
# Order timestamps as the feed writes them: month/day/year hour:minute.
ORDER_TIMESTAMP = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"
ORDER_TIMESTAMP_FORMAT = "M/d/yyyy H:mm"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def _matching(c: str | Column, pattern: str, cast: str) -> Column:
    text = trim_space(c)
    return F.when(text.rlike(pattern), text.try_cast(cast))


def _finite(value: Column) -> Column:
    """Null for numbers too large for a double, which the cast makes infinite."""
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def plain_double(c: str | Column) -> Column:
    """Trimmed text in plain decimal notation as a finite double, else null."""
    return _finite(_matching(c, PLAIN_DECIMAL, "double"))


def plain_decimal(c: str | Column, precision: int = 38, scale: int = 6) -> Column:
    """Trimmed text in plain decimal notation as an exact decimal, else null."""
    return _matching(c, PLAIN_DECIMAL, f"decimal({precision},{scale})")


def whole_int(c: str | Column) -> Column:
    """Trimmed text of a whole number as an int, else null (also on overflow)."""
    return _matching(c, WHOLE_NUMBER, "int")


def finite_double(c: str | Column) -> Column:
    """Trimmed decimal text, exponent allowed, as a finite double, else null."""
    return _finite(_matching(c, DECIMAL_WITH_EXPONENT, "double"))


def iso_date(c: str | Column) -> Column:
    """Trimmed text read strictly as ``yyyy-MM-dd``; invalid dates give null."""
    text = trim_space(c)
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd")
    )


def order_timestamp(c: str | Column) -> Column:
    """Order date text read strictly as ``M/d/yyyy H:mm`` into timestamp_ntz.

    The text must have exactly that shape (no padding, no other separators)
    and name a real date and time (``2/30/2003`` and ``24:00`` give null).
    The value is parsed as a wall-clock time without time zone, so it never
    depends on the session time zone; the zone-aware ``try_to_timestamp``
    only serves as the validity check, since the zone-free parser raises on
    impossible dates instead of returning null.
    """
    c = _col(c)
    fmt = F.lit(ORDER_TIMESTAMP_FORMAT)
    valid = c.rlike(ORDER_TIMESTAMP) & F.try_to_timestamp(c, fmt).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(c, fmt))
