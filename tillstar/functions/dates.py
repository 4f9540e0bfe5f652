"""Calendar helpers used by the staging projection and the statistics flow."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly two-digit day, two-digit month, four-digit year.
DMY_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def year_month(ts: Column) -> Column:
    """Month label ``yyyy-MM`` of a timestamp or date."""
    return F.date_format(ts, "yyyy-MM")


def date_parts(ts: Column, prefix: str) -> list[Column]:
    """Integer year, month and day of month, named ``<prefix>_year`` etc."""
    return [
        F.year(ts).alias(f"{prefix}_year"),
        F.month(ts).alias(f"{prefix}_month"),
        F.dayofmonth(ts).alias(f"{prefix}_day"),
    ]


def parse_dmy(text: Column) -> Column:
    """Date from ``dd/MM/yyyy`` text; NULL unless the text is exactly that form
    and names an existing calendar date.  Never raises on bad text."""
    return F.when(text.rlike(DMY_PATTERN), F.try_to_date(text, "dd/MM/yyyy"))


def dmy_to_year_month(text: Column) -> Column:
    """``dd/MM/yyyy`` text to ``yyyy-MM``; NULL for anything that is not a valid date."""
    return year_month(parse_dmy(text))


def parse_iso_date(text: Column) -> Column:
    """Date from ``yyyy-MM-dd`` text of an existing date, else NULL."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def ntz_literal(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal from a naive datetime or ISO text.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def ntz_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a ``timestamp_ntz`` wall time.

    Computed from calendar parts (day number, hour, minute, seconds with
    fraction), which read a wall time as written, so no session time zone or
    daylight-saving gap can shift the result.
    """
    day = F.unix_date(F.to_date(ts)).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (day * F.lit(86_400_000_000) + F.hour(ts).cast("long") * F.lit(3_600_000_000)
            + F.minute(ts).cast("long") * F.lit(60_000_000) + (seconds * F.lit(1_000_000)).cast("long"))
