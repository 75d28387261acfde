"""Joins between payment feeds, id mappings and store totals.

Mappings and the site directory are small, fixed tables; joins against them
let the planner choose a broadcast hash join from the scan's size estimate
(``spark.sql.autoBroadcastJoinThreshold``), which AQE re-checks at run time,
and fall back to a sort-merge join when a side is larger. No join here forces
a broadcast of a side whose size is not known.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrecon.functions.amounts import MONEY, zero


def key_match(left: Column, right: Column, null_safe: bool) -> Column:
    """Equality of two keys; with ``null_safe`` a NULL key matches a NULL key."""
    return left.eqNullSafe(right) if null_safe else (left == right)


def map_to_store(
    facts: DataFrame,
    mapping: DataFrame,
    fact_key: str,
    null_safe: bool,
    map_key: str = "map_key",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Attach the mapping's ``store`` to each fact row; rows without a match drop.

    ``mapping`` must hold one row per key when each fact should count once.
    """
    m = mapping.select(F.col(map_key).alias("_mk"), "store")
    joined = facts.join(m, key_match(F.col(fact_key), F.col("_mk"), null_safe), "inner")
    return joined.drop("_mk")


def map_keys_preserved(
    mapping: DataFrame,
    key_totals: DataFrame,
    key: str,
    amount: str,
    day_col: str | None = None,
    null_safe: bool = True,
) -> DataFrame:
    """Every mapping row, with the facts' pre-summed ``amount`` for its key or 0.

    The mapping side is preserved, so an idle terminal still yields its store
    with 0 and a repeated mapping row counts its terminal again. The facts are
    summed per key first: the preserved side of a left join cannot be
    broadcast, so the per-key totals are the side that moves.
    """
    t = key_totals.select(
        *( [F.col(day_col).alias("_day")] if day_col else [] ),
        F.col(key).alias("_k"),
        F.col(amount).alias("_amt"),
    )
    cond = key_match(F.col("map_key"), F.col("_k"), null_safe)
    if day_col:
        cond = (F.col(day_col) == F.col("_day")) & cond
    joined = mapping.join(t, cond, "left")
    return joined.withColumn(amount, F.coalesce(F.col("_amt"), zero())).drop("_k", "_amt", "_day")


def align_feeds(totals: Mapping[str, DataFrame], keys: Sequence[str], amount_col: str = "amount") -> DataFrame:
    """Line up per-feed store totals on ``keys`` in one aggregation.

    Each input holds ``keys`` plus one amount column; the output has one row per
    key present in any input, a ``<feed>_amt`` column that is NULL where that
    feed has no row, and a ``<feed>_present`` flag. Tagging and unioning the
    inputs and summing conditionally plans a single shuffle, where a chain of
    full outer joins would plan one per feed.
    """
    parts = []
    for feed, df in totals.items():
        amt = [c for c in df.columns if c not in keys][0]
        parts.append(
            df.select(*keys, F.lit(feed).alias("_feed"), F.col(amt).cast(MONEY).alias(amount_col))
        )
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    aggs = []
    for feed in totals:
        hit = F.col("_feed") == F.lit(feed)
        aggs.append(F.sum(F.when(hit, F.col(amount_col))).cast(MONEY).alias(f"{feed}_amt"))
        aggs.append(F.max(hit).alias(f"{feed}_present"))
    return tagged.groupBy(*keys).agg(*aggs)
