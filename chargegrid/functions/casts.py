"""Lenient casts: an unreadable value becomes NULL instead of failing the job.

Spark runs with ANSI semantics, so a plain ``cast`` of dirty text raises;
these helpers use ``try_cast`` and explicit patterns instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargegrid.functions.text import _col, clean

# Text accepted as booleans, compared case-insensitively after trimming.
TRUE_WORDS = ["true", "t", "yes", "y", "on", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "off", "0"]

_DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def lenient_integer(c, target: str = "bigint") -> Column:
    """Read text as a number rounded half up to an integer, else NULL.

    Going through ``decimal(38,0)`` rounds ``7.5`` to 8 and ``7.4`` to 7,
    accepts surrounding spaces and exponents, and gives NULL for text
    that is not a number or does not fit ``target``.
    """
    return _col(c).try_cast("decimal(38,0)").try_cast(target)


def lenient_decimal(c, precision: int, scale: int) -> Column:
    """Read text as ``decimal(precision, scale)``, rounding half up; else NULL."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def lenient_boolean(c) -> Column:
    """Read boolean-like text (true/t/yes/y/on/1, false/f/no/n/off/0)."""
    v = F.lower(clean(c))
    return F.when(v.isin(TRUE_WORDS), F.lit(True)).when(
        v.isin(FALSE_WORDS), F.lit(False)
    )


def day_first_date(c) -> Column:
    """Read ``d/M/yyyy`` text (one- or two-digit day and month) as a date.

    Impossible dates such as 31/02/2020 and any other layout give NULL.
    """
    v = clean(c)
    return F.when(v.rlike(_DAY_FIRST), F.try_to_date(v, "d/M/yyyy"))


def month_from_parts(year, month) -> Column:
    """First day of month ``month`` of ``year``; months outside 1..12 roll over.

    Month 13 of 2020 is 2021-01-01 and month 0 is the previous December.
    NULL when either part is NULL, the year is below 1, or the resulting
    year falls outside 1..9999, however large the numbers are.
    """
    y = _col(year).cast("bigint")
    m = _col(month).cast("bigint")
    total = F.try_add(F.try_multiply(y, F.lit(12)), F.try_subtract(m, F.lit(1)))
    ry = F.floor(total / F.lit(12)).cast("bigint")
    rm = (F.pmod(total, F.lit(12)) + F.lit(1)).cast("int")
    ok = (y >= 1) & (ry >= 1) & (ry <= 9999)
    return F.when(ok, F.make_date(ry.cast("int"), rm, F.lit(1)))
