"""The master workbook's id → store sheets as one clean mapping table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrecon.operators.aggregates import dedupe_keep_first
from tillrecon.rules import MAPPING_SHEETS

# Feeds whose jobs keep only the first listing of an id; the others keep every row.
FIRST_ONLY = {"card_a": True, "wallet": True, "card_b": False, "finance": False}


def master_map_ingest(master_map: DataFrame) -> DataFrame:
    """One row per row of the four mapping sheets, tagged with its feed.

    ``is_first`` marks the lowest ordinal per (sheet, map_key), NULL keys
    forming one group. Ids and store texts are kept exactly as written: store
    names are matched as exact text everywhere.
    """
    feed = F.lit(None).cast("string")
    for name, sheet in MAPPING_SHEETS.items():
        feed = F.when(F.col("sheet_no") == sheet, F.lit(name)).otherwise(feed)
    tagged = master_map.where(F.col("sheet_no").isin(list(MAPPING_SHEETS.values()))).select(
        feed.alias("feed"),
        F.col("ordinal").cast("bigint").alias("ordinal"),
        F.col("map_key").cast("string").alias("map_key"),
        F.col("store").cast("string").alias("store"),
    )
    return dedupe_keep_first(tagged, ["feed", "map_key"], "ordinal", flag="is_first")


def feed_mapping(mapping: DataFrame, feed: str, first_only: bool | None = None) -> DataFrame:
    """The (ordinal, map_key, store) rows a feed job maps through.

    ``mapping`` is the output of :func:`master_map_ingest` (or a table written
    from it). ``first_only`` defaults to the feed's rule; passing True for
    card_b or finance counts a repeated id once, for its first store.
    """
    keep_first = FIRST_ONLY[feed] if first_only is None else first_only
    rows = mapping.where(F.col("feed") == feed)
    if keep_first:
        rows = rows.where(F.col("is_first"))
    return rows.select("ordinal", "map_key", "store")
