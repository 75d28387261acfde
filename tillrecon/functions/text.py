"""Text clean-up for identifiers and store names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def strip_apostrophes(c: Column | str) -> Column:
    """Remove every apostrophe, wherever it sits; NULL stays NULL.

    Provider files quote ids and dates with apostrophes so that spreadsheet
    tools keep them as text (``'1001``, ``'28-12-2023 09:00:00'``).
    """
    return F.translate(_col(c), "'", "")


def key_to_string(df: DataFrame, name: str) -> Column:
    """Render the join key ``name`` of ``df`` as text.

    Text keys pass unchanged, so ids keep leading zeros. Numeric keys are cast,
    and integral doubles go through ``bigint`` first, so that ``41234567.0``
    becomes ``41234567`` rather than ``4.1234567E7``.
    """
    col = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(col == F.floor(col), col.cast("bigint").cast("string")).otherwise(
            col.cast("string")
        )
    return col.cast("string")


def canonical_name(c: Column | str) -> Column:
    """Store name with outer white space trimmed and lower-cased (Unicode)."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
