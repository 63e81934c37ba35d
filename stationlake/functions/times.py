"""Time parsing and the day arithmetic of daily crawls (all UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Renderings used by the crawl: request bounds, day labels of landed files, ingestion stamps.
REQUEST_BOUND = "yyyy-MM-dd'T'HH:mm:ss'Z'"
DAY_LABEL = "yyyyMMdd"
STAMP = "yyyy-MM-dd HH:mm:ss"

# ISO-8601 date-time with an explicit offset (or Z), optional fraction.
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?([+-]\d{2}:\d{2}|Z)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_utc(c) -> Column:
    """ISO-8601 text with an offset -> timestamp (microseconds kept); anything else -> null."""
    c = _col(c)
    return F.when(c.rlike(ISO_WITH_OFFSET), c.try_cast("timestamp"))


def parse_stamp(c) -> Column:
    """An ingestion stamp ``yyyy-MM-dd HH:mm:ss`` read as UTC (session zone is UTC); bad text -> null."""
    return F.try_to_timestamp(_col(c), F.lit(STAMP))


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(_col(ts))


def day_start_of_label(label) -> Column:
    """Start (00:00 UTC) of the day named by a ``yyyyMMdd`` label, e.g. a landed file's prefix."""
    return F.try_to_timestamp(F.substring(_col(label), 1, 8), F.lit(DAY_LABEL))


def previous_day_bounds(run_ts) -> tuple[Column, Column]:
    """Start and end of the UTC day before ``run_ts``: 00:00:00 and 23:59:59 of that day."""
    start = F.date_trunc("day", _col(run_ts)) - F.expr("INTERVAL 1 DAY")
    end = start + F.expr("INTERVAL 86399 SECONDS")
    return start, end


def iso_text_near_day(c, day) -> Column:
    """A filter on raw ISO-8601 text that keeps every reading of UTC ``day`` (and some neighbours).

    Offsets lie within +-14 hours, so a reading of ``day`` is written with a
    local date from the day before to the day after. The text range compares
    strings, so the scan can push it down and skip row groups; the exact UTC
    test runs after parsing.
    """
    import datetime as dt

    d = dt.date.fromisoformat(str(day))
    lo, hi = (d - dt.timedelta(days=1)).isoformat(), (d + dt.timedelta(days=2)).isoformat()
    c = _col(c)
    return (c >= F.lit(lo)) & (c < F.lit(hi))
