"""Diagnostics around the reconciliation: where money is lost, which inputs are
inconsistent, and which landed files or lines look wrong.

Each function is one Spark job over whole tables. Groupings are on bounded
keys (feed, file, id, store, date); wide inputs are reduced with map-side
partial aggregation before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillrecon.functions.amounts import MONEY, comma_tolerant_amount, fill_zero, zero
from tillrecon.functions.amounts import PLAIN_NUMBER
from tillrecon.functions.text import canonical_name, strip_apostrophes
from tillrecon.operators.joins import key_match, map_to_store
from tillrecon.plans import feeds
from tillrecon.plans.mapping import feed_mapping, master_map_ingest
from tillrecon.plans.report import Options, aligned_totals, feed_payments, feed_store_totals
from tillrecon.rules import COUNTED_TENDERS, EXCLUDED_STORES, GRAND_TOTAL, RECEIVED_FEEDS, REPORT_FEEDS
from tillrecon.sources.tables import FEED_TABLES, Tables

Day = dt.date | str


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------------ money lost between feed and store

def _store_listings(tables: Tables, feed: str) -> DataFrame:
    """How many stores the feed's mapping (the site directory for pos) gives each id: ``id, stores``."""
    if feed == "pos":
        listed = feeds.site_stores(tables.sites).select(F.col("site_code").alias("id"), "store")
    else:
        listed = _sheet_rows(tables, feed, None).select(F.col("map_key").alias("id"), "store")
    listed = listed.where(F.col("store").isNotNull() & ~F.col("store").isin(list(EXCLUDED_STORES.get(feed, ()))))
    return listed.groupBy("id").agg(F.count(F.lit(1)).alias("stores"))


def feed_control_totals(tables: Tables, day: Day) -> DataFrame:
    """Per feed: money kept after filters, money that reached a store, and the gap.

    Each feed is read once and summed per id; an id's money reaches every store
    that its mapping lists. Ledger lines name their store themselves.
    """
    pay = feed_payments(tables, day, day)
    # Every feed gets a row even when it kept nothing that day.
    rows = [tables.spark.createDataFrame([(f,) for f in REPORT_FEEDS], "feed string").select(
        "feed", zero().alias("_in"), zero().alias("_out")
    )]
    for feed in REPORT_FEEDS:
        per_id = pay[feed].groupBy("key").agg(F.sum(fill_zero("amount")).cast(MONEY).alias("_in"))
        if feed == "ledger":
            stores = F.col("key").isNotNull().cast("int")
        else:
            null_safe = feed not in ("pos", "finance")
            per_id = per_id.join(_store_listings(tables, feed), key_match(F.col("key"), F.col("id"), null_safe), "left")
            stores = F.coalesce("stores", F.lit(0))
        rows.append(per_id.select(F.lit(feed).alias("feed"), "_in", (F.col("_in") * stores).cast(MONEY).alias("_out")))
    g = _union_all(rows).groupBy("feed").agg(
        F.sum("_in").cast(MONEY).alias("input_amt"), F.sum("_out").cast(MONEY).alias("mapped_amt")
    )
    return g.withColumn("gap", (F.col("input_amt") - F.col("mapped_amt")).cast(MONEY))


def _sheet_rows(tables: Tables, feed: str, first_only: bool | None) -> DataFrame:
    return feed_mapping(master_map_ingest(tables.master_map), feed, first_only)


def unmapped_payment_ids(tables: Tables, day: Day) -> DataFrame:
    """Kept payment ids that no row of their feed's mapping sheet lists."""
    pay = feed_payments(tables, day, day)
    out = []
    for feed in RECEIVED_FEEDS:
        sheet = _sheet_rows(tables, feed, False).select("map_key").distinct()
        null_safe = feed != "finance"
        unknown = pay[feed].join(sheet, key_match(F.col("key"), F.col("map_key"), null_safe), "left_anti")
        out.append(
            unknown.groupBy(F.col("key").alias("id")).agg(
                F.count(F.lit(1)).alias("line_count"),
                F.sum(fill_zero("amount")).cast(MONEY).alias("amount"),
            ).select(F.lit(feed).alias("feed"), "id", "line_count", "amount")
        )
    return _union_all(out)


def idle_mapped_ids(tables: Tables, day: Day) -> DataFrame:
    """Mapping rows a feed job uses whose id had no kept payment on the day."""
    pay = feed_payments(tables, day, day)
    out = []
    for feed in RECEIVED_FEEDS:
        sheet = _sheet_rows(tables, feed, None).where(F.col("map_key").isNotNull())
        seen = pay[feed].where(F.col("key").isNotNull()).select("key").distinct()
        idle = sheet.join(seen, F.col("map_key") == F.col("key"), "left_anti")
        out.append(idle.select(F.lit(feed).alias("feed"), "map_key", "store"))
    return _union_all(out).distinct()


def mapping_duplicate_ids(mapping: DataFrame) -> DataFrame:
    """Ids listed more than once in a sheet; whether their stores disagree; which one wins."""
    g = mapping.groupBy("feed", "map_key").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("store").alias("store_count"),
        F.sort_array(F.collect_set("store")).alias("stores"),
        F.min_by("store", "ordinal").alias("first_store"),
    )
    return g.where(F.col("row_count") >= 2).withColumn("conflict", F.col("store_count") > 1)


# ------------------------------------------------------------------ store names

def store_name_coverage(tables: Tables, day: Day) -> DataFrame:
    """Which feeds, and whether the site directory, know each store of the report."""
    a = aligned_totals(feed_store_totals(tables, day, day))
    names = tables.sites.where(F.col("short_name").isNotNull()).select(F.col("short_name").alias("_n")).distinct()
    flags = [F.coalesce(F.col(f"{f}_present"), F.lit(False)).alias(f"in_{f}") for f in REPORT_FEEDS]
    cov = a.select("store", *flags)
    count = sum((F.col(f"in_{f}").cast("int") for f in REPORT_FEEDS), F.lit(0))
    cov = cov.withColumn("feed_count", count.cast("int"))
    joined = cov.join(names, F.col("store") == F.col("_n"), "left")
    return joined.select("store", *[f"in_{f}" for f in REPORT_FEEDS], "feed_count", F.col("_n").isNotNull().alias("in_sites"))


def store_name_texts(tables: Tables) -> DataFrame:
    """Distinct (store text, source) over the directory, workbook, ledger and collection export."""
    sites = tables.sites.select(F.col("short_name").alias("variant"), F.lit("sites").alias("source"))
    mm = tables.master_map.select(F.col("store").alias("variant"), F.lit("master_map").alias("source"))
    led = feeds.ledger_lines(tables.ledger_entries).select(
        F.col("source_short_name").alias("variant"), F.lit("ledger").alias("source")
    )
    col = tables.pos_collections.where(~F.coalesce(F.col("site_name") == GRAND_TOTAL, F.lit(False))).select(
        F.col("site_name").alias("variant"), F.lit("pos_export").alias("source")
    )
    return _union_all([sites, mm, led, col]).where(F.col("variant").isNotNull()).distinct()


def store_name_variants(tables: Tables) -> DataFrame:
    """Store texts equal after trimming and lower-casing to another, distinct text."""
    texts = store_name_texts(tables)
    per_text = texts.groupBy("variant").agg(F.sort_array(F.collect_set("source")).alias("sources"))
    per_text = per_text.withColumn("canonical", canonical_name("variant"))
    w = Window.partitionBy("canonical")
    counted = per_text.withColumn("variant_count", F.count(F.lit(1)).over(w))
    return counted.where(F.col("variant_count") >= 2).select("variant", "canonical", "sources", "variant_count")


def pos_tender_label_variants(tenders: DataFrame) -> DataFrame:
    """Tender labels that miss a counted tender only by case or outer spaces."""
    intended = F.lit(None).cast("string")
    for label in COUNTED_TENDERS:
        intended = F.when(canonical_name("mop_desc") == F.lit(label.lower()), F.lit(label)).otherwise(intended)
    near = tenders.where(~F.col("mop_desc").isin(list(COUNTED_TENDERS))).withColumn("intended", intended)
    return near.where(F.col("intended").isNotNull()).groupBy("mop_desc", "intended").agg(
        F.count(F.lit(1)).alias("tender_rows"), F.sum("base_amt").cast(MONEY).alias("amount")
    )


# ------------------------------------------------------------------ repeated lines and files

def _amount_as_cleaned(feed: str) -> tuple:
    """The raw table and the amount expression the clean jobs read, per feed."""
    from tillrecon.functions.amounts import add_amounts, coerce_amount, extract_decimal_sum, parse_amount_strict

    if feed == "card_a":
        return parse_amount_strict("net_amount", "acquirer A net_amount")
    if feed == "card_b":
        return add_amounts(coerce_amount("domestic_amt"), coerce_amount("intnl_amt"))
    if feed == "finance":
        return parse_amount_strict("invoice_amt", "finance invoice_amt")
    if feed == "wallet":
        return extract_decimal_sum(strip_apostrophes("amount"))
    if feed == "ledger":
        return parse_amount_strict("balance_sum", "ledger balance_sum")
    raise ValueError(feed)


def _feed_lines(tables: Tables, feed: str) -> DataFrame:
    raw = tables.feed(feed)
    if feed == "ledger":
        return feeds.ledger_lines(raw)
    if feed == "pos_export":
        return feeds.pos_collection_lines(raw)
    return raw


def _line_copies(lines: DataFrame) -> DataFrame:
    """One row per distinct line (all columns, NULLs equal) with its number of copies."""
    return lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_settlement_lines(tables: Tables) -> DataFrame:
    """Files with exactly repeated lines, and the money the extra copies add."""
    out = []
    for feed in ("card_a", "card_b", "finance", "wallet", "ledger"):
        copies = _line_copies(_feed_lines(tables, feed))
        surplus = (F.col("_copies") - 1) * fill_zero(_amount_as_cleaned(feed))
        per_file = copies.groupBy("src_file").agg(
            F.sum("_copies").cast("bigint").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sum(surplus).cast(MONEY).alias("repeated_amount"),
        )
        out.append(
            per_file.where(F.col("total_rows") > F.col("distinct_rows")).select(
                F.lit(feed).alias("feed"), "src_file", "total_rows", "distinct_rows",
                (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"), "repeated_amount",
            )
        )
    return _union_all(out)


def landing_duplicate_files(landing: DataFrame) -> DataFrame:
    """Files of a feed delivered more than once (same checksum) under different paths."""
    grp = Window.partitionBy("feed", "checksum")
    order = grp.orderBy(F.col("modified_at").asc(), F.col("path").asc())
    ranked = landing.select(
        "path", "feed", "checksum", "load_date",
        F.count(F.lit(1)).over(grp).alias("copies"),
        (F.row_number().over(order) == 1).alias("is_original"),
    )
    return ranked.where(F.col("copies") >= 2)


def landing_file_row_stats(tables: Tables) -> DataFrame:
    """Per landed file: data lines read from it, and how many of them are distinct."""
    stats = []
    for feed in FEED_TABLES:
        copies = _line_copies(_feed_lines(tables, feed))
        stats.append(
            copies.groupBy("src_file").agg(
                F.sum("_copies").cast("bigint").alias("data_rows"), F.count(F.lit(1)).alias("distinct_rows")
            ).select(F.lit(feed).alias("_feed"), "src_file", "data_rows", "distinct_rows")
        )
    per_file = _union_all(stats)
    landing = tables.landing_files.select("path", "feed", "load_date")
    joined = landing.join(
        per_file, (F.col("feed") == F.col("_feed")) & (F.col("path") == F.col("src_file")), "left"
    )
    return joined.select(
        "path", "feed", "load_date",
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
        F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
    )


def orphan_feed_rows(tables: Tables) -> DataFrame:
    """Feed lines whose source file is not in the landing listing."""
    listed = tables.landing_files.select(F.col("path"))
    out = []
    for feed in FEED_TABLES:
        per_file = tables.feed(feed).groupBy("src_file").agg(F.count(F.lit(1)).alias("line_count"))
        orphans = per_file.join(listed, F.col("src_file") == F.col("path"), "left_anti")
        out.append(orphans.select(F.lit(feed).alias("feed"), "src_file", "line_count"))
    return _union_all(out)


# ------------------------------------------------------------------ acquirer fees

def card_a_fee_rates(raw: DataFrame) -> DataFrame:
    """Acquirer A fees per landing day and card type, and lines paid short of or beyond them.

    Each line states its gross sale, the MDR fee, GST on that fee, the net
    sale and the amount paid out; the payout should be net minus MDR minus
    GST. ``mdr_rate`` is the day's MDR over its gross sales (NULL on zero
    sales), the figure checked against the acquirer's agreed rate per card
    type. ``payable_gap_lines`` counts lines whose payout differs from that
    rule and ``payable_gap_amt`` sums payout minus rule over them; a line with
    any of those amounts blank is not judged. Blank amounts read as NULL and
    any other non-number fails the job, as for the net amounts the report
    counts.
    """
    from tillrecon.functions.amounts import parse_amount_strict

    amounts = {
        c: parse_amount_strict(c, f"acquirer A {c}")
        for c in ("gross_amount", "mdr", "gst", "net_amount", "payable_amount")
    }
    lines = raw.select("load_date", "card_type", *[v.alias(k) for k, v in amounts.items()])
    gap = F.col("payable_amount") - (F.col("net_amount") - F.col("mdr") - F.col("gst"))
    off = gap != 0
    g = lines.groupBy("load_date", "card_type").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.sum(c).cast(MONEY).alias(c) for c in ("gross_amount", "mdr", "gst", "payable_amount")],
        F.count_if(off).alias("payable_gap_lines"),
        F.coalesce(F.sum(F.when(off, gap)), zero()).cast(MONEY).alias("payable_gap_amt"),
    )
    rate = F.when(F.col("gross_amount") != 0, F.col("mdr").cast("double") / F.col("gross_amount").cast("double"))
    return g.select(
        "load_date", "card_type", "lines", "gross_amount", "mdr", "gst", "payable_amount",
        rate.alias("mdr_rate"), "payable_gap_lines", "payable_gap_amt",
    )


def card_b_fee_rates(raw: DataFrame) -> DataFrame:
    """Acquirer B MDR against sales per landing day and merchant id.

    Sales are the domestic plus international amounts as the feed reads them
    (texts that are not plain numbers count 0), so the rate is measured on the
    money the report counts. ``mdr_rate`` is MDR over sales (NULL on zero
    sales), the figure checked against each merchant's agreed rate.
    ``unread_mdr_lines`` counts lines whose MDR text is set but not a plain
    number; their fee is missing from ``mdr``.
    """
    from tillrecon.functions.amounts import add_amounts, coerce_amount

    mdr = coerce_amount("mdr_amt")
    lines = raw.select(
        "load_date", "merchant_id",
        add_amounts(coerce_amount("domestic_amt"), coerce_amount("intnl_amt")).alias("_sales"),
        mdr.alias("_mdr"),
        (F.col("mdr_amt").isNotNull() & mdr.isNull()).alias("_unread"),
    )
    g = lines.groupBy("load_date", "merchant_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("_sales").cast(MONEY).alias("sales"),
        F.coalesce(F.sum("_mdr"), zero()).cast(MONEY).alias("mdr"),
        F.count_if("_unread").alias("unread_mdr_lines"),
    )
    rate = F.when(F.col("sales") != 0, F.col("mdr").cast("double") / F.col("sales").cast("double"))
    return g.select("load_date", "merchant_id", "lines", "sales", "mdr", rate.alias("mdr_rate"), "unread_mdr_lines")


def wallet_refund_lines(raw: DataFrame) -> DataFrame:
    """Wallet lines whose status is not ``SUCCESS``, per landing day and status, with their money.

    The report adds every wallet line to the store's receipts whatever its
    status, so refunds and other non-success lines count as money received.
    Both amount readings are given: ``amount_ref`` as the report reads it
    (unsigned sum of the decimal fragments) and ``amount_signed`` (one signed
    number, NULL when unreadable). A NULL status is its own group.
    """
    from tillrecon.functions.amounts import extract_decimal_sum, signed_amount

    amount = strip_apostrophes("amount")
    lines = raw.select(
        "load_date",
        strip_apostrophes("status").alias("status"),
        extract_decimal_sum(amount).alias("_ref"),
        signed_amount(amount).alias("_signed"),
    ).where(~F.col("status").eqNullSafe(F.lit("SUCCESS")))
    return lines.groupBy("load_date", "status").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("_ref").cast(MONEY).alias("amount_ref"),
        F.sum("_signed").cast(MONEY).alias("amount_signed"),
    )


def wallet_refund_lines_by_store(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """Wallet lines whose status is not ``SUCCESS``, per store, transaction day and status.

    These are the refunds and failures that the store's wallet totals count as
    receipts. Stores come from each merchant id's first mapping row, NULL matching
    NULL; lines without a store or a transaction day reach no total and drop.
    """
    lines = feeds.wallet_clean(raw).where(~F.col("status").eqNullSafe(F.lit("SUCCESS")))
    mapped = map_to_store(lines, feed_mapping(mapping, "wallet"), "original_mid", null_safe=True)
    txn_day = F.to_date("transaction_at").alias("txn_day")
    return mapped.where("store is not null and transaction_at is not null").groupBy("store", txn_day, "status").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount_ref").cast(MONEY).alias("amount_ref"),
        F.sum(fill_zero("amount_signed")).cast(MONEY).alias("amount_signed"),
    )


# ------------------------------------------------------------------ amounts read as zero or misread

def card_b_unparsed_amounts(raw: DataFrame) -> DataFrame:
    """Acquirer B amount texts that are not plain numbers, with what a comma-tolerant reading recovers."""
    pairs = raw.select(
        F.explode(
            F.array(
                F.struct(F.lit("domestic_amt").alias("column"), F.col("domestic_amt").alias("value")),
                F.struct(F.lit("intnl_amt").alias("column"), F.col("intnl_amt").alias("value")),
            )
        ).alias("p")
    ).select("p.column", "p.value")
    bad = pairs.where(F.col("value").isNotNull() & ~F.col("value").rlike(PLAIN_NUMBER))
    return bad.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(fill_zero(comma_tolerant_amount("value"))).cast(MONEY).alias("recoverable_amt"),
    )


def wallet_amount_misreads(raw: DataFrame) -> DataFrame:
    """Per landing day, wallet lines whose fragment-sum reading differs from the signed reading."""
    clean = feeds.wallet_clean(raw).withColumn("_signed", fill_zero("amount_signed"))
    diff = clean.where(F.col("amount_ref") != F.col("_signed"))
    g = diff.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("misread_rows"),
        F.sum("amount_ref").cast(MONEY).alias("ref_amt"),
        F.sum("_signed").cast(MONEY).alias("signed_amt"),
    )
    return g.withColumn("delta", (F.col("ref_amt") - F.col("signed_amt")).cast(MONEY))


def masked_store_gaps(tables: Tables, day: Day) -> DataFrame:
    """Stores shown balanced only because a book feed has no row for them."""
    a = aligned_totals(feed_store_totals(tables, day, day))
    received = sum((fill_zero(f"{f}_amt") for f in RECEIVED_FEEDS), zero()).cast(MONEY)
    books = (fill_zero("pos_amt") + fill_zero("ledger_amt")).cast(MONEY)
    has_pos = F.coalesce(F.col("pos_present"), F.lit(False))
    has_led = F.coalesce(F.col("ledger_present"), F.lit(False))
    missing = (
        F.when(~has_pos & ~has_led, F.lit("both")).when(~has_pos, F.lit("pos")).when(~has_led, F.lit("ledger"))
    )
    rows = a.select("store", missing.alias("missing"), books.alias("books_amt"), received.alias("total_received"))
    rows = rows.withColumn("hidden_gap", (F.col("books_amt") - F.col("total_received")).cast(MONEY))
    return rows.where(F.col("missing").isNotNull() & (F.col("hidden_gap") != 0))


# ------------------------------------------------------------------ lateness

def late_settlement_lines(tables: Tables) -> DataFrame:
    """Provider lines whose own transaction day differs from their landing folder's date."""
    parts = [
        feeds.card_a_clean(tables.card_a_settlements).select(
            F.lit("card_a").alias("feed"), "load_date", F.col("tran_day").alias("txn_day"), F.col("net_amount").alias("amount")
        ),
        feeds.card_b_clean(tables.card_b_settlements).select(
            F.lit("card_b").alias("feed"), "load_date", F.col("tran_day").alias("txn_day"), "amount"
        ),
        feeds.finance_clean(tables.finance_invoices).select(
            F.lit("finance").alias("feed"), "load_date", F.col("invoice_day").alias("txn_day"), F.col("invoice_amt").alias("amount")
        ),
        feeds.wallet_clean(tables.wallet_payments).select(
            F.lit("wallet").alias("feed"), "load_date", F.to_date("transaction_at").alias("txn_day"), F.col("amount_ref").alias("amount")
        ),
    ]
    lines = _union_all(parts)
    late = lines.where(F.col("txn_day").isNotNull() & (F.col("txn_day") != F.col("load_date")))
    return late.groupBy("feed", "load_date", "txn_day").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(fill_zero("amount")).cast(MONEY).alias("amount")
    )


def late_pos_postings(tenders: DataFrame) -> DataFrame:
    """Tenders that reached head office on a later calendar day than their bill."""
    delay = F.datediff(F.to_date("posted_at"), F.to_date("bill_date"))
    late = tenders.where(delay > 0).select("site_code", F.to_date("bill_date").alias("bill_day"), "base_amt", delay.alias("_d"))
    return late.groupBy("site_code", "bill_day").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.sum("base_amt").cast(MONEY).alias("late_amt"),
        F.max("_d").cast("int").alias("max_delay_days"),
    )


# ------------------------------------------------------------------ books

def ledger_entry_breakdown(raw: DataFrame, day: Day) -> DataFrame:
    """What one day's ledger export holds per ledger and entry type, and what counts."""
    from tillrecon.operators.relational import filter_business_date

    clean = feeds.ledger_clean(filter_business_date(raw, "load_date", day))
    return clean.groupBy("ledger", "entry_type_long").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("balance_sum").cast(MONEY).alias("amount"),
        F.max("counted").alias("counted"),
    )


def unknown_pos_sites(tenders: DataFrame, sites: DataFrame) -> DataFrame:
    """Site codes on tenders that the site directory lacks, with their money."""
    unknown = tenders.join(sites.select("site_code"), "site_code", "left_anti")
    return unknown.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("tender_rows"),
        F.sum("base_amt").cast(MONEY).alias("amount"),
        F.min("bill_date").alias("first_bill_at"),
        F.max("bill_date").alias("last_bill_at"),
    )


def pos_export_vs_database(tables: Tables, day: Day) -> DataFrame:
    """POS database card totals against the POS collection export, per store."""
    from tillrecon.operators.joins import align_feeds

    db = feeds.pos_store_totals(feeds.pos_payments(tables.pos_tenders, day), tables.sites).select(
        "business_date", "store", F.col("pos_amt").alias("db")
    )
    ex = feeds.pos_collection_store_totals(feeds.pos_collection_payments(tables.pos_collections, day)).select(
        "business_date", "store", F.col("pos_amt").alias("export")
    )
    a = align_feeds({"db": db, "export": ex}, ["business_date", "store"])
    return a.select(
        "store",
        fill_zero("db_amt").alias("db_amt"),
        fill_zero("export_amt").alias("export_amt"),
        (fill_zero("db_amt") - fill_zero("export_amt")).cast(MONEY).alias("gap"),
    )
