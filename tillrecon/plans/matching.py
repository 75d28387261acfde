"""Line-level views: card tenders paired with settlement lines, and store names
tied together through the mapping workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillrecon.functions.amounts import MONEY
from tillrecon.functions.text import canonical_name
from tillrecon.operators.aggregates import number_within
from tillrecon.plans import feeds
from tillrecon.plans.mapping import feed_mapping
from tillrecon.session import checkpoint_dir


def _with_store(lines: DataFrame, mapping: DataFrame, key: str) -> DataFrame:
    """Every line with its terminal's store, NULL where the mapping has none."""
    named = mapping.select(F.col("map_key").alias("_mk"), "store")
    return lines.join(named, F.col(key).eqNullSafe(F.col("_mk")), "left").drop("_mk")


def card_tenders(tenders: DataFrame, sites: DataFrame) -> DataFrame:
    """``Credit Card`` tenders with their store from the site directory."""
    stores = feeds.site_stores(sites)
    till = tenders.where(F.col("mop_desc") == "Credit Card").join(stores, "site_code", "left")
    return till.select(
        "store", F.to_date("bill_date").alias("business_date"), F.col("base_amt").cast(MONEY).alias("amount"),
        "tender_id", "bill_date",
    )


def card_lines(card_a_raw: DataFrame, card_b_raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """Acquirer A and B lines with their store from each terminal's first mapping row."""
    a = feeds.card_a_clean(card_a_raw, keep=("approval_code", "rrn"))
    a = _with_store(a, feed_mapping(mapping, "card_a"), "tid").select(
        "store", F.col("tran_day").alias("business_date"), F.col("net_amount").alias("amount"),
        F.lit("card_a").alias("settlement_feed"), "src_file", F.col("tid").alias("terminal"), F.col("tran_at").alias("_t"),
        "approval_code", "rrn",
    )
    b = feeds.card_b_clean(card_b_raw, keep=("approval_code",)).withColumn("amount", F.nullif("amount", F.lit(0)))
    b = _with_store(b, feed_mapping(mapping, "card_b", first_only=True), "terminal_number").select(
        "store", F.col("tran_day").alias("business_date"), "amount",
        F.lit("card_b").alias("settlement_feed"), "src_file", F.col("terminal_number").alias("terminal"),
        F.col("tran_day").cast("timestamp_ntz").alias("_t"),
        "approval_code", F.lit(None).cast("string").alias("rrn"),
    )
    return a.unionByName(b)


def pos_card_line_matching(till: DataFrame, lines: DataFrame) -> DataFrame:
    """Pair each card tender at the tills with one settlement line of the same store, day and amount.

    ``till`` comes from :func:`card_tenders` and ``lines`` from :func:`card_lines`. Each is read twice, so
    pass them as written tables. Within a (store, day, amount) group both
    sides are numbered in a fixed order and paired by number, so a group of
    n tenders and m lines gives min(n, m) pairs and the rest unmatched, never
    all n × m pairs. The numbering spreads a large group over many tasks
    (:func:`tillrecon.operators.aggregates.number_within`). ``status`` is ``matched``, ``tender_only`` or
    ``settlement_only``; the last two carry a ``reason``. A line without a store,
    day or readable amount can't be paired and stays unmatched.
    """
    group = ["store", "business_date", "amount"]
    t_num = number_within(till, group, ["bill_date", "tender_id"])
    s_num = number_within(lines, group, ["_t", "settlement_feed", "src_file", "terminal", "approval_code", "rrn"])
    paired = t_num.join(s_num, group + ["_seq"], "full_outer")
    status = (
        F.when(F.col("tender_id").isNotNull() & F.col("settlement_feed").isNotNull(), F.lit("matched"))
        .when(F.col("tender_id").isNotNull(), F.lit("tender_only"))
        .otherwise(F.lit("settlement_only"))
    )
    reason = (
        F.when(status == "matched", F.lit(None))
        .when(F.col("store").isNull(), F.lit("no store"))
        .when(F.col("business_date").isNull(), F.lit("no date"))
        .when(F.col("amount").isNull(), F.lit("no amount"))
        .otherwise(F.lit("no counterpart"))
    )
    return paired.select(
        "store", "business_date", "amount", "tender_id", "bill_date", "settlement_feed", "src_file", "terminal",
        "approval_code", "rrn", status.alias("status"), reason.alias("reason"),
    )


def store_alias_components(master_map: DataFrame, excluded: tuple[str, ...] = ("0x2a",)) -> DataFrame:
    """Store names tied together through shared workbook ids or case and space variants.

    Nodes are the workbook's store texts. Every text is linked to the smallest
    text sharing one of its (sheet, id) rows and to the smallest text with the
    same trimmed, lower-cased form (star links, never all pairs). Components
    are found by propagating the smallest label along links until nothing
    changes; each round's labels are checkpointed to cut the lineage.
    """
    spark = master_map.sparkSession
    stores = master_map.where(F.col("store").isNotNull() & ~F.col("store").isin(list(excluded)))
    nodes = stores.select("store").distinct()
    by_key = stores.where(F.col("map_key").isNotNull()).select(
        "store", F.min("store").over(Window.partitionBy("sheet_no", "map_key")).alias("hub")
    )
    by_name = nodes.select("store", F.min("store").over(Window.partitionBy(canonical_name("store"))).alias("hub"))
    star = by_key.unionByName(by_name).where(F.col("store") != F.col("hub")).distinct()
    edges = star.unionByName(star.select(F.col("hub").alias("store"), F.col("store").alias("hub"))).distinct()
    edges = edges.select(F.col("store").alias("src"), F.col("hub").alias("dst"))

    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    labels = nodes.select("store", F.col("store").alias("label")).checkpoint()
    while True:
        offers = edges.join(labels, edges["dst"] == labels["store"]).select(F.col("src").alias("store"), "label")
        new = labels.unionByName(offers).groupBy("store").agg(F.min("label").alias("label")).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "_old"), "store").where(F.col("label") != F.col("_old"))
        labels = new
        if changed.isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("store", F.col("label").alias("component"), "component_size")
