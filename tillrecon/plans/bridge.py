"""Known causes of the reconciliation gaps, each with its share of every store-day's difference.

The report is corrected step by step, each step on top of the earlier ones. Once absent
books count as zero, a difference is a plain sum over lines, so one pass over each feed
gives the difference after every step: a line carries one amount per step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrecon.functions.amounts import (
    MONEY, add_amounts, comma_tolerant_amount, fill_zero, parse_amount_strict, signed_amount, zero,
)
from tillrecon.functions.dates import as_date
from tillrecon.functions.text import canonical_name, strip_apostrophes
from tillrecon.operators.joins import key_match
from tillrecon.operators.relational import exclude_values, filter_business_date, time_range
from tillrecon.plans import feeds
from tillrecon.plans.audit import failed_days
from tillrecon.plans.mapping import FIRST_ONLY
from tillrecon.rules import COUNTED_ENTRY_TYPE, COUNTED_LEDGER, COUNTED_TENDERS, EXCLUDED_STORES, RECEIVED_FEEDS
from tillrecon.sources.tables import Tables

#: The steps that change lines, in order; before them, absent books start to count as zero (``masked``).
LINE_STEPS = ("mapping_repeats", "amount_texts", "late_lines", "tender_labels", "repeated_lines")
STEPS = ("masked", *LINE_STEPS, "store_names")
_STAGES = ("base", *LINE_STEPS)


def _counted(raw: DataFrame) -> DataFrame:
    """Each distinct line, whatever file it is in, with its number of copies."""
    columns = [c for c in raw.columns if c != "src_file"]
    return raw.groupBy(*columns).agg(F.count("*").alias("_copies"), F.any_value("src_file").alias("src_file"))


def _received_lines(tables: Tables, feed: str) -> DataFrame:
    """(load_date, txn_day, key, plain, corrected, copies): both readings of each line's amount."""
    lines = _counted(tables.feed(feed))
    if feed == "card_a":
        day = F.to_date(feeds.parse_iso_timestamp(F.col("tran_date"), "acquirer A tran_date"))
        key, plain = strip_apostrophes("tid"), parse_amount_strict("net_amount", "acquirer A net_amount")
        corrected = plain
    elif feed == "card_b":
        day, key = feeds.parse_date(F.col("tran_date"), "acquirer B tran_date", padded=True), F.col("terminal_number")
        plain = add_amounts(feeds.coerce_amount("domestic_amt"), feeds.coerce_amount("intnl_amt"))
        corrected = add_amounts(comma_tolerant_amount("domestic_amt"), comma_tolerant_amount("intnl_amt"))
    elif feed == "finance":
        day = feeds.parse_date(strip_apostrophes("invoice_date"), "finance invoice_date")
        key, plain = F.col("supplier_id"), parse_amount_strict("invoice_amt", "finance invoice_amt")
        corrected = plain
    else:
        day = F.to_date(feeds.parse_timestamp(strip_apostrophes("transaction_date"), "wallet transaction_date"))
        key, plain = strip_apostrophes("original_mid"), feeds.extract_decimal_sum(strip_apostrophes("amount"))
        corrected = signed_amount("amount")
    return lines.select(
        "load_date", day.alias("txn_day"), key.alias("key"), fill_zero(plain).alias("plain"),
        fill_zero(corrected).alias("corrected"), F.col("_copies").alias("copies"),
    )


def _received(tables: Tables, mapping: DataFrame, feed: str, start: dt.date, end: dt.date) -> DataFrame:
    """(business_date, store, one amount per stage) of a provider feed, summed per id before the mapping."""
    lines = _received_lines(tables, feed)
    on_load = F.lit(True) if feed == "card_b" else F.col("txn_day").eqNullSafe(F.col("load_date"))
    amounts = lambda a, b, c, d: [x.cast(MONEY).alias(n) for x, n in zip((a, b, c, d), ("plain", "text", "late", "once"))]
    landed = F.struct(
        F.col("load_date").alias("business_date"), *amounts(F.col("plain") * F.col("copies"), F.col("corrected") * F.col("copies"), zero(), zero())
    )
    dated = F.struct(
        F.col("txn_day").alias("business_date"), *amounts(zero(), zero(), F.col("corrected") * F.col("copies"), F.col("corrected"))
    )
    counts = F.filter(F.array(F.when(on_load, landed), dated), lambda x: x.isNotNull())
    spread = lines.select("key", F.explode(counts).alias("_c")).select("key", "_c.*")
    spread = filter_business_date(spread, "business_date", start, end)
    per_key = spread.groupBy("business_date", "key").agg(*[F.sum(c).alias(c) for c in ("plain", "text", "late", "once")])

    rows = mapping.where((F.col("feed") == feed) & F.col("store").isNotNull()).select("map_key", "store", "is_first")
    rows = exclude_values(rows, "store", EXCLUDED_STORES.get(feed, ()))
    if FIRST_ONLY[feed]:
        rows = rows.where("is_first")
    first = lambda c: F.when(F.col("is_first"), F.col(c)).otherwise(zero())
    mapped = per_key.join(rows, key_match(F.col("key"), F.col("map_key"), feed != "finance")).select(
        "business_date", "store", F.col("plain").alias("base"), first("plain").alias("mapping_repeats"),
        first("text").alias("amount_texts"), first("late").alias("late_lines"), first("late").alias("tender_labels"),
        first("once").alias("repeated_lines"),
    )
    if feed == "card_b":  # idle terminals put their store on every date's report
        idle = rows.select(feeds._days(start, end).alias("business_date"), "store", *[zero().alias(s) for s in _STAGES])
        mapped = mapped.unionByName(idle)
    return mapped


def _books(tables: Tables, start: dt.date, end: dt.date) -> DataFrame:
    labels = {label.lower(): label for label in COUNTED_TENDERS}
    till = tables.pos_tenders.where(canonical_name("mop_desc").isin(list(labels)) & time_range("bill_date", start, end))
    amount, exact = fill_zero(F.col("base_amt").cast(MONEY)), F.col("mop_desc").isin(list(COUNTED_TENDERS))
    later = {"tender_labels", "repeated_lines"}
    pos = till.join(feeds.site_stores(tables.sites), "site_code").select(
        F.to_date("bill_date").alias("business_date"), "store",
        *[(amount if s in later else F.when(exact, amount).otherwise(zero())).alias(s) for s in _STAGES],
        exact.alias("pos"), F.lit(False).alias("ledger"),
    )
    counted = (F.col("ledger") == COUNTED_LEDGER) & (F.col("entry_type_long") == COUNTED_ENTRY_TYPE)
    lines = _counted(filter_business_date(tables.ledger_entries, "load_date", start, end).where(counted))
    balance = fill_zero(parse_amount_strict("balance_sum", "ledger balance_sum"))
    ledger = lines.where("source_short_name is not null").select(
        F.col("load_date").alias("business_date"), F.col("source_short_name").alias("store"),
        *[(balance if s == "repeated_lines" else balance * F.col("_copies")).cast(MONEY).alias(s) for s in _STAGES],
        F.lit(False).alias("pos"), F.lit(True).alias("ledger"),
    )
    return pos.unionByName(ledger)


def _step(after: str, before: str) -> Column:
    return (F.col(after) - F.col(before)).cast(MONEY)


def variance_bridge(tables: Tables, mapping: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Per (business_date, store): the reported difference, what each step changes, and what stays unexplained.

    ``masked``: a store absent from a book feed shows its gap. ``mapping_repeats``: a
    repeated id counts once. ``amount_texts``: amounts read as signed numbers with commas.
    ``late_lines``: provider lines count on their own day. ``tender_labels``: misspelt tender
    labels count. ``repeated_lines``: copies of a line count once. ``store_names``: names that
    differ from the site directory's by case or outer spaces count under the latter.
    """
    start, end = as_date(start), as_date(end)
    signed = _books(tables, start, end)
    for feed in RECEIVED_FEEDS:
        got = _received(tables, mapping, feed, start, end)
        signed = signed.unionByName(got.select(
            "business_date", "store", *[(-F.col(s)).cast(MONEY).alias(s) for s in _STAGES],
            F.lit(False).alias("pos"), F.lit(False).alias("ledger"),
        ))
    bad = failed_days(tables.landing_files, start, end).select("business_date")
    per_store = signed.groupBy("business_date", "store").agg(
        *[F.sum(s).cast(MONEY).alias(s) for s in _STAGES], (F.max("pos") & F.max("ledger")).alias("_both")
    ).join(bad, "business_date", "left_anti")

    names = tables.sites.where("short_name is not null").select("short_name").distinct()
    exact = names.select(F.col("short_name").alias("store"), F.col("short_name").alias("_exact"))
    alike = names.groupBy(canonical_name("short_name").alias("_name")).agg(F.min("short_name").alias("_alike"))
    named = per_store.join(exact, "store", "left").join(alike, canonical_name("store") == F.col("_name"), "left")
    # A row counts its corrected difference under the directory's name, which may be another row's.
    sides = F.explode(F.array(
        F.struct(F.col("store").alias("name"), F.lit(True).alias("own")),
        F.struct(F.coalesce("_exact", "_alike", "store").alias("name"), F.lit(False).alias("own")),
    ))
    own = lambda c: F.sum(F.when(F.col("_s.own"), c).otherwise(zero())).cast(MONEY)
    final = named.select("*", sides.alias("_s")).groupBy("business_date", F.col("_s.name").alias("store")).agg(
        own(F.when(F.col("_both"), F.col("base")).otherwise(zero())).alias("reported"),
        *[own(F.col(s)).alias(s) for s in _STAGES],
        F.sum(F.when(~F.col("_s.own"), F.col("repeated_lines")).otherwise(zero())).cast(MONEY).alias("unexplained"),
    )
    before = ("reported", "base", *LINE_STEPS)
    after = ("base", *LINE_STEPS, "unexplained")
    return final.select(
        "business_date", "store", "reported", *[_step(a, b).alias(s) for s, a, b in zip(STEPS, after, before)], "unexplained"
    )
