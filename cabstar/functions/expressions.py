"""Column expressions shared by the staging, dimension and fact builds.

All of them are built-in Spark SQL functions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_KEY = -1

# Whole values that mean "missing" in comma-separated files, as common CSV readers take them.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_or_unknown(c: str | Column) -> Column:
    """NULL source key -> the unknown member -1; any other value is kept as it is."""
    return F.coalesce(col(c), F.lit(UNKNOWN_KEY))


def round_half_even_int(c: str | Column) -> Column:
    """Double -> INT rounding ties to even (2.5 -> 2, 3.5 -> 4); overflow fails under ANSI."""
    return F.rint(col(c)).cast("int")


def round_half_up_int(c: str | Column) -> Column:
    """Double -> INT rounding ties away from zero, as numeric literals are rounded on insert."""
    return F.round(col(c)).cast("int")


def flag_to_boolean(c: str | Column) -> Column:
    """True only for exactly 'Y'; 'y', 'Y ', 'N' and NULL are false (never NULL)."""
    return col(c).eqNullSafe(F.lit("Y"))


def typed_constant(value, dtype: str) -> Column:
    return F.lit(value).cast(dtype)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that ``>= 0`` style rules treat it as missing."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def is_missing_number(c: str | Column) -> Column:
    """NULL or NaN."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def calendar_date(ts: str | Column) -> Column:
    """Wall-clock date of a TIMESTAMP_NTZ value."""
    return col(ts).cast("date")


def hour_start(ts: str | Column) -> Column:
    """The start of the wall-clock hour of a TIMESTAMP_NTZ value, whatever the session zone."""
    return F.timestamp_add("HOUR", F.hour(col(ts)), calendar_date(ts).cast("timestamp_ntz"))


def date_key(d: str | Column) -> Column:
    """Date -> integer yyyymmdd, e.g. 2024-01-05 -> 20240105."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_name(d: str | Column, pad: bool = True) -> Column:
    """English weekday name, right-padded with spaces to nine characters."""
    name = F.date_format(col(d), "EEEE")
    return F.rpad(name, 9, " ") if pad else name


def iso_week(d: str | Column) -> Column:
    """ISO-8601 week number (2021-01-03 is week 53)."""
    return F.weekofyear(col(d))


def is_weekend(d: str | Column) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(col(d)).isin(1, 7)


def cents(c: str | Column) -> Column:
    """Money as an exact DECIMAL(18,2) amount of cents."""
    return col(c).cast("decimal(18,2)")


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column taken as cents; independent of row order."""
    return F.sum(cents(c)).cast("decimal(18,2)")


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in (fractional) minutes of wall-clock time, whatever the session zone."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / 6.0e7


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a ``datetime`` or ISO text; no time zone is applied."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def date_literal(value) -> Column:
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("date")


def load_time_literal(at: _dt.datetime | str | None = None) -> Column:
    """One load time for every row of a load.

    A literal taken once on the driver, so a recomputed partition carries the same value.
    """
    if at is None:
        at = _dt.datetime.now().replace(microsecond=0)
    return ntz_literal(at)
