"""Report arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillrecon.functions.amounts import MONEY


def difference(books: Column, received: Column, books_present: Column | None = None) -> Column:
    """Books minus received.

    With ``books_present`` the difference is formed only where every book feed
    has a row for the store and is 0 elsewhere: a store missing from a book
    feed reads as balanced, however large its gap.
    """
    gap = (books - received).cast(MONEY)
    if books_present is None:
        return gap
    return F.when(books_present, gap).otherwise(F.lit(0).cast(MONEY))


def variance_direction(c: Column | str) -> Column:
    """``over_received`` when providers report more than the books, else ``under_received``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col < 0, F.lit("over_received")).otherwise(F.lit("under_received"))
