"""Grouped sums, first-row de-duplication and control totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillrecon.functions.amounts import MONEY, zero


def sum_by(df: DataFrame, keys: Sequence[str], amount: str, out: str, zero_if_all_null: bool = True) -> DataFrame:
    """Grouped sum with NULL keys dropped.

    With ``zero_if_all_null`` a group whose amounts are all NULL sums to 0, so a
    store that is present with blank amounts still counts as present. Spark
    sums partially on the map side, so a hot key costs one row per task.
    """
    kept = df
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    total = F.sum(F.col(amount)).cast(MONEY)
    if zero_if_all_null:
        total = F.coalesce(total, zero())
    return kept.groupBy(*keys).agg(total.alias(out))


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order: str, flag: str | None = None) -> DataFrame:
    """The row with the lowest ``order`` per ``keys`` (NULL keys form one group).

    With ``flag`` every row is kept and marked instead. ``dropDuplicates`` would
    keep an arbitrary row, so the sheet order is made explicit.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    ranked = df.withColumn("_rn", F.row_number().over(w))
    if flag:
        return ranked.withColumn(flag, F.col("_rn") == 1).drop("_rn")
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def number_within(
    df: DataFrame, group: Sequence[str], order: Sequence[str], out: str = "_seq", buckets: int = 64
) -> DataFrame:
    """Number each group's rows 1..n, without sorting a whole group in one task.

    Rows are spread over ``buckets`` by a hash of their ``order`` values and
    numbered inside each (group, bucket) by ``order``; each bucket is then
    offset by the sizes of the group's lower buckets, taken from a count table
    of at most ``buckets`` rows per group. A group of any size is numbered by
    up to ``buckets`` tasks. The numbering is a fixed order (bucket, then
    ``order``), which is what pairing by number needs; it is not ``order``
    itself. Rows equal in all ``order`` columns are numbered in any order.
    """
    # One struct key for the group: equal structs match with NULL fields, so NULL keys form a group,
    # and every step partitions on the same (group, bucket) columns.
    tagged = df.withColumn("_g", F.struct(*[F.col(c) for c in group])).withColumn(
        "_b", F.pmod(F.xxhash64(*order), F.lit(buckets))
    )
    ranked = tagged.withColumn("_r", F.row_number().over(Window.partitionBy("_g", "_b").orderBy(*order)))
    sizes = tagged.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_n"))
    lower = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_g", "_b", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_off"))
    joined = ranked.join(offsets, ["_g", "_b"], "inner")
    return joined.select(*df.columns, (F.col("_off") + F.col("_r")).cast("bigint").alias(out))


def any_variance(report: DataFrame, col: str = "difference") -> DataFrame:
    """One row: whether any report row has a non-zero ``col``, and how many do."""
    return report.agg(
        (F.count_if(F.col(col) != 0) > 0).alias("has_variance"),
        F.count_if(F.col(col) != 0).cast("bigint").alias("variance_stores"),
    )
