"""Date expressions: parse feed text, normalise it and take calendar parts.

All parsing goes through ``try_to_date`` so that junk, impossible dates and
text in another layout give null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchmart.schemas import DATE_PATTERNS

ISO_DAY = "yyyy-MM-dd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: str | Column, pattern: str) -> Column:
    """Text trimmed of spaces and read with ``pattern``; null when invalid.

    Only the space character is trimmed, so a no-break space defeats parsing
    exactly as it would in the feed's own tools.
    """
    return F.try_to_date(F.trim(_col(text)), pattern)


def parse_feed_date(feed: str, text: str | Column = "Date") -> Column:
    """The feed's Date text parsed with that feed's layout."""
    return parse_date(text, DATE_PATTERNS[feed])


def normalize_date(d: str | Column) -> Column:
    """A date rendered as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(d), ISO_DAY)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def days_late(match_date: str | Column, loaded: str | Column) -> Column:
    """Days from a match date to the UTC calendar date of a delivery."""
    return F.datediff(utc_date(loaded), _col(match_date))


def calendar_parts(d: str | Column) -> dict[str, Column]:
    """Year, Month, Day, Weekday (Sunday = 1 ... Saturday = 7) and Quarter."""
    d = _col(d)
    return {
        "Year": F.year(d),
        "Month": F.month(d),
        "Day": F.dayofmonth(d),
        "Weekday": F.dayofweek(d),
        "Quarter": F.quarter(d),
    }
