"""Row filters. Written as plain predicates so Catalyst can push them to the scan."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrecon.functions.dates import as_date, day_after_start, day_start


def filter_business_date(df: DataFrame, col: str, start: dt.date | str, end: dt.date | str | None = None) -> DataFrame:
    """Rows whose DATE column ``col`` lies in ``[start, end]`` (one day when ``end`` is None).

    On a parquet scan this becomes a pushed range filter, and on a table
    partitioned by ``col`` it prunes partitions.
    """
    lo = as_date(start)
    hi = as_date(end) if end is not None else lo
    if lo == hi:
        return df.where(F.col(col) == F.lit(lo))
    return df.where(F.col(col).between(F.lit(lo), F.lit(hi)))


def time_range(col: str | Column, start: dt.date | str, end: dt.date | str | None = None) -> Column:
    """``start 00:00:00 <= col < (end + 1 day) 00:00:00`` on a zone-free timestamp.

    The half-open form keeps the last fractional second of the day, which an
    inclusive ``BETWEEN ... 23:59:59`` would lose.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (c >= day_start(start)) & (c < day_after_start(end if end is not None else start))


def filter_time_range(df: DataFrame, col: str, start: dt.date | str, end: dt.date | str | None = None) -> DataFrame:
    return df.where(time_range(col, start, end))


def filter_in(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Rows whose ``col`` equals one of ``values`` exactly."""
    return df.where(F.col(col).isin(list(values)))


def filter_all_equal(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Rows where every column equals its value exactly."""
    pred = F.lit(True)
    for name, value in conditions.items():
        pred = pred & (F.col(name) == F.lit(value))
    return df.where(pred)


def exclude_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Drop rows whose ``col`` is one of ``values`` (placeholder stores); NULLs are kept."""
    vals = list(values)
    if not vals:
        return df
    return df.where(F.col(col).isNull() | ~F.col(col).isin(vals))


def filter_nonzero(df: DataFrame, col: str) -> DataFrame:
    """Rows whose exact decimal ``col`` is not zero."""
    return df.where(F.col(col) != 0)
