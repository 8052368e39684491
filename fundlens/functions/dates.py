"""Date parsing and time-zone aware calendar dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-month-year with '-' separators, 1-2 digit day and month, 4-digit year.
_DMY = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
_DMY_FORMAT = "d-M-yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_dmy_date(text: Column | str) -> Column:
    """'01-08-2025' and '1-8-2025' -> 2025-08-01; anything else (ISO text,
    impossible days, two-digit years, words, padding) -> NULL."""
    c = _col(text)
    return F.when(c.rlike(_DMY), F.try_to_date(c, _DMY_FORMAT))


def parse_dmy_date_strict(text: Column | str) -> Column:
    """Like parse_dmy_date, but a malformed non-NULL value fails the query."""
    c = _col(text)
    parsed = parse_dmy_date(c)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("malformed day-month-year date: "), c)),
    ).otherwise(parsed).cast("date")


def local_date(ts: Column | str, zone: Column | str) -> Column:
    """Calendar date of the instant ``ts`` as seen in time zone ``zone``.

    Midnight in Tokyo is the same calendar day in Tokyo, although it falls on
    the previous day in UTC. Independent of the session time zone.
    """
    z = _col(zone)
    wall = F.convert_timezone(None, z, _col(ts).cast("timestamp_ntz"))
    return F.to_date(wall)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of the instant ``ts`` in UTC."""
    return local_date(ts, F.lit("UTC"))
