"""Reusable column expressions.

All of them are Catalyst expressions, so they run inside whole-stage code
generation and push down where Spark can push them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(ts: str | Column) -> Column:
    """First instant of the UTC calendar month, as a timestamp."""
    return F.date_trunc("month", _col(ts))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in the session time zone (UTC)."""
    return F.to_date(_col(ts))


def hours_between(end: str | Column, start: str | Column) -> Column:
    """(end - start) in hours, as a double, with microsecond precision."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def completed_years(birth: str | Column, as_of: dt.date | str | Column) -> Column:
    """Age in completed years; NULL without a birth date.

    ``months_between`` counts whole months when the days of month match or both
    are month ends, so a 29 February birthday is reached on 28 February of a
    common year.
    """
    ref = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    return F.floor(F.months_between(ref, _col(birth)) / F.lit(12)).cast("bigint")


def normalise_spaces(text: str | Column) -> Column:
    """Trim and collapse inner runs of white space to one space."""
    return F.trim(F.regexp_replace(_col(text), r"\s+", " "))


def digits_only(text: str | Column) -> Column:
    """Keep only the digits of a text, such as a phone number."""
    return F.regexp_replace(_col(text), r"[^0-9]", "")


def mask_all_but_last(text: str | Column, keep: int = 4, mask: str = "*") -> Column:
    """Replace every character but the last ``keep`` with ``mask``."""
    c = _col(text)
    n = F.length(c)
    hidden = F.greatest(n - F.lit(keep), F.lit(0))
    return F.when(c.isNull(), None).otherwise(
        F.concat(F.repeat(F.lit(mask), hidden), F.substring(c, -keep, keep))
    )


def not_true(predicate: Column) -> Column:
    """True when a predicate is false or NULL: the rows a filter on it removes."""
    return ~F.coalesce(predicate, F.lit(False))
