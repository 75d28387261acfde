"""Date and time parsing with named formats.

Every parser reads one explicit layout, builds the value from its parts with
``make_date`` / ``make_timestamp_ntz`` (zone-free, so a business day never
shifts with the session time zone), returns NULL for NULL input and fails the
job on text that does not fit or names an impossible date such as 31/02/2023.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd with an optional HH:mm:ss (acquirer A transaction dates).
ISO_DATE_OPTIONAL_TIME = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{1,2}):(\d{1,2}):(\d{1,2}))?$"
# d/M/yyyy, zero padding optional (finance dates).
DAY_FIRST_SLASH = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
# dd/MM/yyyy (acquirer B dates).
DAY_FIRST_SLASH_PADDED = r"^(\d{2})/(\d{2})/(\d{4})$"
# d-M-yyyy H:m:s (wallet transaction times).
DAY_FIRST_DASH_TIME = r"^(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"


def _part(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx).cast("int")


def _fail_unless(c: Column, pattern: str, value: Column, what: str) -> Column:
    return F.when(c.isNull(), F.lit(None)).otherwise(
        F.when(c.rlike(pattern) & value.isNotNull(), value).otherwise(
            F.raise_error(F.concat(F.lit(f"unreadable {what}: "), c))
        )
    )


def parse_iso_timestamp(c: Column | str, what: str = "transaction date") -> Column:
    """``yyyy-MM-dd HH:mm:ss``, or midnight for a bare ``yyyy-MM-dd``."""
    col = _col(c)
    p = ISO_DATE_OPTIONAL_TIME
    hour = F.coalesce(F.nullif(F.regexp_extract(col, p, 4), F.lit("")).cast("int"), F.lit(0))
    minute = F.coalesce(F.nullif(F.regexp_extract(col, p, 5), F.lit("")).cast("int"), F.lit(0))
    second = F.coalesce(F.nullif(F.regexp_extract(col, p, 6), F.lit("")).cast("int"), F.lit(0))
    value = F.make_timestamp_ntz(_part(col, p, 1), _part(col, p, 2), _part(col, p, 3), hour, minute, second)
    return _fail_unless(col, p, value, what).cast("timestamp_ntz")


def parse_date(c: Column | str, what: str = "date", padded: bool = False) -> Column:
    """``d/M/yyyy`` read day first; ``padded`` takes two-digit days and months only."""
    col = _col(c)
    p = DAY_FIRST_SLASH_PADDED if padded else DAY_FIRST_SLASH
    value = F.make_date(_part(col, p, 3), _part(col, p, 2), _part(col, p, 1))
    return _fail_unless(col, p, value, what).cast("date")


def parse_timestamp(c: Column | str, what: str = "transaction time") -> Column:
    """``d-M-yyyy H:m:s`` read day first."""
    col = _col(c)
    p = DAY_FIRST_DASH_TIME
    value = F.make_timestamp_ntz(
        _part(col, p, 3), _part(col, p, 2), _part(col, p, 1),
        _part(col, p, 4), _part(col, p, 5), _part(col, p, 6),
    )
    return _fail_unless(col, p, value, what).cast("timestamp_ntz")


def truncate_to_date(c: Column | str) -> Column:
    return F.to_date(_col(c))


def day_start(day: dt.date | str) -> Column:
    """Midnight opening ``day``, as a zone-free timestamp literal."""
    return F.lit(f"{as_date(day).isoformat()} 00:00:00").cast("timestamp_ntz")


def day_after_start(day: dt.date | str) -> Column:
    """Midnight closing ``day`` (the first instant of the next day)."""
    d = as_date(day) + dt.timedelta(days=1)
    return F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp_ntz")


def as_date(day: dt.date | str) -> dt.date:
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(day)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
