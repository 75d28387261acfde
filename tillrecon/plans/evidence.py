"""Which store a terminal stands in, judged by the till takings its payments coincide with."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillrecon.functions.amounts import MONEY, fill_zero
from tillrecon.plans import feeds
from tillrecon.sources.tables import Tables

#: The tender that a feed's payments are rung up as.
TENDER_OF = {"card_a": "Credit Card", "card_b": "Credit Card", "wallet": "Paytm_EDC_1"}


def _payments(tables: Tables) -> DataFrame:
    """Distinct (feed, id, day, amount) of all payments that have them."""
    a = feeds.card_a_clean(tables.card_a_settlements).select("tid", "tran_day", "net_amount")
    b = feeds.card_b_clean(tables.card_b_settlements).select("terminal_number", "tran_day", "amount")
    w = feeds.wallet_clean(tables.wallet_payments).select("original_mid", F.to_date("transaction_at"), "amount_signed")
    out = None
    for feed, df in (("card_a", a), ("card_b", b), ("wallet", w)):
        part = df.toDF("id", "day", "amount").select(F.lit(feed).alias("feed"), "*")
        out = part if out is None else out.unionByName(part)
    return out.where("id is not null and day is not null and amount <> 0").distinct()


def terminal_store_evidence(tables: Tables, mapping: DataFrame) -> DataFrame:
    """Per terminal or merchant id: the store whose tenders match most of its payments, and the mapped one.

    A payment's (day, amount) meets each store at most once, so the join gives at most
    as many rows per payment as there are stores, and they are counted before they move on.
    """
    payments = _payments(tables)
    tender = F.explode(F.create_map(*[F.lit(x) for pair in TENDER_OF.items() for x in pair])).alias("feed", "_tender")
    tills = (
        tables.pos_tenders.where(F.col("mop_desc").isin(sorted(set(TENDER_OF.values()))))
        .join(feeds.site_stores(tables.sites), "site_code")
        .select("mop_desc", "store", F.to_date("bill_date").alias("day"), F.col("base_amt").cast(MONEY).alias("amount"))
        .distinct()
        .select("*", tender).where("mop_desc = _tender").drop("mop_desc", "_tender")
    )
    mapped = mapping.where("is_first and map_key is not null").select(
        "feed", F.col("map_key").alias("id"), F.col("store").alias("mapped_store")
    )
    hits = payments.join(tills, ["feed", "day", "amount"]).groupBy("feed", "id", "store").agg(F.count("*").alias("hits"))
    best = hits.join(mapped, ["feed", "id"], "left").groupBy("feed", "id").agg(
        F.min(F.struct((-F.col("hits")).alias("rank"), "store", "hits")).alias("best"),
        F.max(F.when(F.col("store") == F.col("mapped_store"), F.col("hits"))).alias("mapped_hits"),
    )
    pairs = payments.groupBy("feed", "id").agg(F.count("*").alias("pairs"))
    return pairs.join(best, ["feed", "id"], "left").join(mapped, ["feed", "id"], "left").select(
        "feed", "id", "pairs",
        F.col("best.store").alias("likely_store"), F.coalesce("best.hits", F.lit(0)).alias("likely_hits"),
        "mapped_store", F.coalesce("mapped_hits", F.lit(0)).alias("mapped_hits"),
    )


def mapping_corrections(evidence: DataFrame) -> DataFrame:
    """The ids of :func:`terminal_store_evidence` whose payments mostly meet another store's tills than the mapped one's."""
    wrong = (2 * F.col("likely_hits") > F.col("pairs")) & (F.col("likely_hits") > F.col("mapped_hits"))
    return evidence.where(wrong).select("feed", "id", F.col("mapped_store").alias("old_store"), F.col("likely_store").alias("new_store"))


def corrected_mapping(mapping: DataFrame, corrections: DataFrame) -> DataFrame:
    """The mapping with one row for each corrected id, in the place of all rows it had; new ids come last."""
    fixed = corrections.select("feed", F.col("id").alias("map_key"), F.col("new_store").alias("store"))
    places = mapping.groupBy("feed", "map_key").agg(F.min("ordinal").alias("ordinal"))
    ends = mapping.groupBy("feed").agg(F.max("ordinal").alias("end"))
    added = F.row_number().over(Window.partitionBy("feed", F.col("ordinal").isNull()).orderBy("map_key"))
    rows = fixed.join(places, ["feed", "map_key"], "left").join(ends, "feed", "left").select(
        "feed", F.coalesce("ordinal", fill_zero("end").cast("bigint") + added).alias("ordinal"), "map_key", "store", F.lit(True).alias("is_first")
    )
    return mapping.join(fixed, ["feed", "map_key"], "left_anti").select(*rows.columns).unionByName(rows)


def restated_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Store-days whose receipts or difference are others in ``after``; a missing row counts 0."""
    parts = [
        df.select("business_date", "store", *[
            F.when(F.lit(side == name), F.col(c)).cast(MONEY).alias(f"{c.removeprefix('total_')}_{name}")
            for c in ("total_received", "difference") for name in ("before", "after")
        ])
        for side, df in (("before", before), ("after", after))
    ]
    money = ["received_before", "received_after", "difference_before", "difference_after"]
    rows = parts[0].unionByName(parts[1]).groupBy("business_date", "store").agg(*[fill_zero(F.sum(c).cast(MONEY)).alias(c) for c in money])
    return rows.where("received_before <> received_after or difference_before <> difference_after")
