"""Invoice time parsing and timestamp arithmetic on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted invoice time texts: month/day/year hour:minute with one- or
# two-digit month, day and hour, and year-month-day hour:minute:second.
MDY_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}\z"
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _as_col(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _between(text: Column, before: str, n: int, after: str) -> Column:
    """The number that ends at the ``n``-th ``before`` and starts after the last ``after`` left of it."""
    return F.substring_index(F.substring_index(text, before, n), after, -1).try_cast("int")


def _digits(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def _build(year: Column, month: Column, day: Column, hour: Column, minute: Column, second: Column) -> Column:
    valid = (year >= 1) & (second < 60)
    return F.when(valid, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def parse_invoice_time(col) -> Column:
    """Zone-less timestamp of an invoice time text, or null when it does not parse.

    Accepts ``M/d/yyyy H:mm`` (seconds 0) and ``yyyy-MM-dd HH:mm:ss`` exactly:
    no surrounding blanks, and impossible dates (month 13, day 45, year 0) give
    null.  Built from the matched fields, so the result does not depend on the
    session time zone.
    """
    # The pattern is matched once; the fields then lie at known separators.
    text = _as_col(col)
    mdy = _build(
        _between(text, " ", 1, "/"),
        F.substring_index(text, "/", 1).try_cast("int"),
        _between(text, "/", 2, "/"),
        _between(text, ":", 1, " "),
        F.substring_index(text, ":", -1).try_cast("int"),
        F.lit(0),
    )
    iso = _build(*[_digits(text, start, length) for start, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))])
    return F.when(text.rlike(MDY_PATTERN), mdy).when(text.rlike(ISO_PATTERN), iso)


def epoch_micros(col) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch(), _as_col(col))


def from_epoch_micros(col) -> Column:
    """Zone-less timestamp at the given microseconds since 1970-01-01."""
    return F.timestamp_add("MICROSECOND", _as_col(col), _epoch())


def mean_time(col) -> Column:
    """Aggregate: mean of non-null zone-less timestamps, truncated to the microsecond.

    Sums epoch microseconds as decimal(38,0) (a long sum overflows after a few
    thousand lines) and divides with integer division.
    """
    micros = epoch_micros(col).cast("decimal(38,0)")
    total = F.sum(micros)
    n = F.count(micros)
    # total - total % n is a multiple of n, so the division is exact and the
    # result is truncated toward zero like integer division.
    mean = ((total - total % n) / n).cast("bigint")
    return F.when(n > 0, from_epoch_micros(mean))
