"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An offset follows a time of day, so the day of a plain date is none.
_OFFSET = r":\d{2}(?:\.\d+)?\s*([+-])(\d{2}):?(\d{2})?$"
_MICROS_PER_DAY = 86_400_000_000


def utc_wall_clock(text: Column) -> Column:
    """Kick-off text as a zoneless timestamp holding UTC wall-clock time.

    ``2023-08-11T19:00:00+02:00`` gives 17:00; a trailing ``Z`` or no offset
    means UTC already. Null or unreadable text gives null. The offset is taken
    apart by hand so the result is the same under any session time zone.
    """
    text = F.trim(text)
    local = text.try_cast("timestamp_ntz")
    sign = F.when(F.regexp_extract(text, _OFFSET, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.regexp_extract(text, _OFFSET, 2)
    minutes = F.regexp_extract(text, _OFFSET, 3)
    offset_minutes = F.when(
        hours == "", F.lit(0)
    ).otherwise(sign * (hours.cast("int") * 60 + F.when(minutes == "", 0).otherwise(minutes.cast("int"))))
    return local - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes, F.lit(0))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant (a ``timestamp`` column)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (dates)."""
    return F.datediff(later, earlier)


def path_part(path: Column, name: str) -> Column:
    """Text after ``name=`` up to the next ``/`` of a file path, else null."""
    value = F.regexp_extract(path, rf"(?:^|/){name}=([^/]*)", 1)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def path_date(path: Column, name: str = "ingestion_date") -> Column:
    """A ``name=YYYY-MM-DD`` folder value of a path as a date, else null."""
    return path_part(path, name).try_cast("date")
