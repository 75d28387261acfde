"""The six feeds of the reconciliation: typed clean-up, kept payments, store totals.

Every feed job is written over a range of business dates ``[start, end]`` and
carries ``business_date`` as a grouping key, so the one-day report and a
month of reports are the same plan; only the scan's date range differs.

Each feed has three steps:

* ``<feed>_clean(raw)``: the landed text lines, typed, one row per line.
* ``<feed>_payments(raw, start, end, basis)``: the lines the report counts,
  after date, tender and ledger filters and the amount reading, as
  ``(business_date, key, amount)`` before any mapping. ``basis="load"`` dates
  a line by the folder it landed in (lines of another transaction day drop,
  except for acquirer B, whose files are trusted to hold one day);
  ``basis="txn"`` takes lines from every folder and dates them by their own
  transaction day.
  ``keep`` adds columns, such as the file that a line came in.
* ``<feed>_store_totals(payments, ...)``: one row per (business_date, store).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrecon.functions.amounts import (
    MONEY,
    add_amounts,
    coerce_amount,
    extract_decimal_sum,
    fill_zero,
    parse_amount_strict,
    signed_amount,
    zero,
)
from tillrecon.functions.dates import as_date, parse_date, parse_iso_timestamp, parse_timestamp
from tillrecon.functions.text import strip_apostrophes
from tillrecon.operators.aggregates import sum_by
from tillrecon.operators.joins import map_keys_preserved, map_to_store
from tillrecon.operators.relational import exclude_values, filter_business_date, time_range
from tillrecon.rules import COUNTED_ENTRY_TYPE, COUNTED_LEDGER, COUNTED_TENDERS, EXCLUDED_STORES, GRAND_TOTAL
from tillrecon.sources.files import HEADER_NAMES

Day = dt.date | str


def _by_basis(df: DataFrame, start: Day, end: Day, basis: str, txn_day: str) -> DataFrame:
    """Date the kept lines by landing folder or by their own transaction day."""
    if basis == "load":
        return df.where(F.col(txn_day) == F.col("load_date")).withColumn("business_date", F.col("load_date"))
    if basis == "txn":
        return df.where(F.col(txn_day).between(F.lit(as_date(start)), F.lit(as_date(end)))).withColumn(
            "business_date", F.col(txn_day)
        )
    raise ValueError(f"basis must be 'load' or 'txn', not {basis!r}")


def _scan_days(raw: DataFrame, start: Day, end: Day, basis: str) -> DataFrame:
    # With the load basis only the range's folders are read: a pushed filter,
    # or partition pruning on a table partitioned by load_date.
    return filter_business_date(raw, "load_date", start, end) if basis == "load" else raw


def _days(start: Day, end: Day):
    return F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)), F.expr("interval 1 day")))


# ---------------------------------------------------------------- acquirer A

def card_a_clean(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Acquirer A lines typed: apostrophes out of ``tid``, dates and net amounts read; ``keep`` adds raw columns.

    ``tran_date`` is ``yyyy-MM-dd HH:mm:ss`` or a bare ``yyyy-MM-dd`` (midnight);
    a blank net amount is NULL; anything unreadable fails the job.
    """
    tran_at = parse_iso_timestamp(F.col("tran_date"), "acquirer A tran_date")
    return raw.select(
        "src_file",
        "load_date",
        strip_apostrophes("tid").alias("tid"),
        tran_at.alias("tran_at"),
        F.to_date(tran_at).alias("tran_day"),
        parse_amount_strict("net_amount", "acquirer A net_amount").alias("net_amount"),
        *keep,
    )


def card_a_payments(raw: DataFrame, start: Day, end: Day | None = None, basis: str = "load", keep: tuple[str, ...] = ()) -> DataFrame:
    return card_a_kept(card_a_clean(_scan_days(raw, start, end or start, basis)), start, end, basis, keep)


def card_a_kept(clean: DataFrame, start: Day, end: Day | None = None, basis: str = "load", keep: tuple[str, ...] = ()) -> DataFrame:
    """The typed lines that count for the range."""
    kept = _by_basis(clean, start, end or start, basis, "tran_day")
    return kept.select("business_date", F.col("tid").alias("key"), fill_zero("net_amount").alias("amount"), *keep)


def card_a_store_totals(payments: DataFrame, mapping: DataFrame) -> DataFrame:
    """Sum per store through the first listing of each terminal; NULL tid matches a NULL key."""
    mapped = map_to_store(payments, mapping, "key", null_safe=True)
    return sum_by(mapped, ["business_date", "store"], "amount", "card_a_amt")


# ---------------------------------------------------------------- acquirer B

def card_b_clean(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Acquirer B lines typed; amount texts that are not plain numbers read as NULL; ``keep`` adds raw columns."""
    dom = coerce_amount("domestic_amt")
    intl = coerce_amount("intnl_amt")
    return raw.select(
        "src_file",
        "load_date",
        "terminal_number",
        parse_date(F.col("tran_date"), "acquirer B tran_date", padded=True).alias("tran_day"),
        dom.alias("domestic"),
        intl.alias("international"),
        add_amounts(dom, intl).alias("amount"),
        *keep,
    )


def card_b_payments(raw: DataFrame, start: Day, end: Day | None = None, basis: str = "load", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line of the range's files (load basis), or lines by their tran_day (txn basis)."""
    end = end or start
    scanned = _scan_days(raw, start, end, basis)
    if basis == "load":
        dom = coerce_amount("domestic_amt")
        intl = coerce_amount("intnl_amt")
        return scanned.select(
            F.col("load_date").alias("business_date"),
            F.col("terminal_number").alias("key"),
            add_amounts(dom, intl).alias("amount"),
            *keep,
        )
    clean = card_b_clean(scanned)
    kept = _by_basis(clean, start, end, "txn", "tran_day")
    return kept.select("business_date", F.col("terminal_number").alias("key"), "amount", *keep)


def card_b_store_totals(payments: DataFrame, mapping: DataFrame, start: Day, end: Day | None = None) -> DataFrame:
    """Sum over mapping rows, each receiving its terminal's total or 0.

    Every mapping row appears on every business date of the range, so a store
    whose terminals were idle still reports 0, and a repeated mapping row
    counts its terminal twice. The placeholder store is dropped afterwards.
    """
    end = end or start
    key_totals = payments.groupBy("business_date", "key").agg(F.sum("amount").cast(MONEY).alias("amount"))
    grid = mapping.select("map_key", "store").withColumn("business_date", _days(start, end))
    rows = map_keys_preserved(grid, key_totals, "key", "amount", day_col="business_date", null_safe=True)
    rows = exclude_values(rows, "store", EXCLUDED_STORES["card_b"])
    return sum_by(rows, ["business_date", "store"], "amount", "card_b_amt")


# ---------------------------------------------------------------- consumer finance

def finance_clean(raw: DataFrame) -> DataFrame:
    """Finance invoice lines typed: dates read day first without apostrophes."""
    return raw.select(
        "src_file",
        "load_date",
        "supplier_id",
        "invoice_no",
        parse_date(strip_apostrophes("invoice_date"), "finance invoice_date").alias("invoice_day"),
        parse_amount_strict("invoice_amt", "finance invoice_amt").alias("invoice_amt"),
    )


def finance_payments(raw: DataFrame, start: Day, end: Day | None = None, basis: str = "load", keep: tuple[str, ...] = ()) -> DataFrame:
    return finance_kept(finance_clean(_scan_days(raw, start, end or start, basis)), start, end, basis, keep)


def finance_kept(clean: DataFrame, start: Day, end: Day | None = None, basis: str = "load", keep: tuple[str, ...] = ()) -> DataFrame:
    """The typed invoices that count for the range."""
    kept = _by_basis(clean, start, end or start, basis, "invoice_day")
    return kept.select("business_date", F.col("supplier_id").alias("key"), F.col("invoice_amt").alias("amount"), *keep)


def finance_store_totals(payments: DataFrame, mapping: DataFrame) -> DataFrame:
    """Pair every mapping row with the invoices of its dealer code; NULLs never match.

    Invoices are summed per dealer first, so a repeated mapping row or a dealer
    with many invoices costs one row per (dealer, mapping row), not all pairs.
    """
    per_key = payments.where(F.col("key").isNotNull()).groupBy("business_date", "key").agg(
        F.sum("amount").cast(MONEY).alias("amount")
    )
    mapped = map_to_store(per_key, mapping.where(F.col("map_key").isNotNull()), "key", null_safe=False)
    return sum_by(mapped, ["business_date", "store"], "amount", "finance_amt")


# ---------------------------------------------------------------- wallet terminals

def wallet_clean(raw: DataFrame) -> DataFrame:
    """Wallet lines without apostrophes, with both amount readings side by side.

    ``amount_ref`` adds the ``digits.digits`` fragments of the text, unsigned,
    as the report reads it; ``amount_signed`` reads one signed number.
    """
    amount = strip_apostrophes("amount")
    return raw.select(
        "src_file",
        "load_date",
        strip_apostrophes("original_mid").alias("original_mid"),
        parse_timestamp(strip_apostrophes("transaction_date"), "wallet transaction_date").alias("transaction_at"),
        extract_decimal_sum(amount).alias("amount_ref"),
        signed_amount(amount).alias("amount_signed"),
        strip_apostrophes("status").alias("status"),
    )


def wallet_payments(
    raw: DataFrame, start: Day, end: Day | None = None, basis: str = "load", amount: str = "fragments", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Kept wallet lines; ``amount="signed"`` reads each amount as one signed number (NULL → 0)."""
    return wallet_kept(wallet_clean(_scan_days(raw, start, end or start, basis)), start, end, basis, amount, keep)


def wallet_kept(
    clean: DataFrame, start: Day, end: Day | None = None, basis: str = "load", amount: str = "fragments", keep: tuple[str, ...] = ()
) -> DataFrame:
    """The typed lines that count for the range."""
    kept = _by_basis(clean.withColumn("txn_day", F.to_date("transaction_at")), start, end or start, basis, "txn_day")
    if amount == "fragments":
        amt = F.col("amount_ref")
    elif amount == "signed":
        amt = fill_zero("amount_signed")
    else:
        raise ValueError(f"amount must be 'fragments' or 'signed', not {amount!r}")
    return kept.select("business_date", F.col("original_mid").alias("key"), amt.alias("amount"), *keep)


def wallet_store_totals(payments: DataFrame, mapping: DataFrame) -> DataFrame:
    mapped = map_to_store(payments, mapping, "key", null_safe=True)
    return sum_by(mapped, ["business_date", "store"], "amount", "wallet_amt")


# ---------------------------------------------------------------- POS tenders (books)

def pos_payments(tenders: DataFrame, start: Day, end: Day | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Counted card and wallet-terminal tenders billed in the range (half-open day bounds)."""
    end = end or start
    kept = tenders.where(F.col("mop_desc").isin(list(COUNTED_TENDERS)) & time_range("bill_date", start, end))
    return kept.select(
        F.to_date("bill_date").alias("business_date"),
        F.col("site_code").alias("key"),
        "mop_desc",
        F.col("base_amt").cast(MONEY).alias("amount"),
        "bill_date",
        *keep,
    )


def pos_site_tender_totals(payments: DataFrame) -> DataFrame:
    """Per site and tender: amount (NULL when all NULL), latest bill time, rows."""
    return payments.groupBy("business_date", F.col("key").alias("site_code"), "mop_desc").agg(
        F.sum("amount").cast(MONEY).alias("total_amt"),
        F.max("bill_date").alias("max_bill_at"),
        F.count(F.lit(1)).alias("tender_rows"),
    )


def site_stores(sites: DataFrame) -> DataFrame:
    """Site code → store name; sites without a short name are not stores."""
    return sites.where(F.col("short_name").isNotNull()).select("site_code", F.col("short_name").alias("store"))


def pos_store_totals(payments: DataFrame, sites: DataFrame) -> DataFrame:
    """Per store: summed tenders (0 when all NULL) and the latest bill time.

    Unknown site codes drop; two site codes sharing a short name add together.
    """
    stores = site_stores(sites)
    joined = payments.join(stores, payments["key"] == stores["site_code"], "inner")
    return joined.groupBy("business_date", "store").agg(
        F.coalesce(F.sum("amount").cast(MONEY), zero()).alias("pos_amt"),
        F.max("bill_date").alias("last_bill_at"),
    )


# ---------------------------------------------------------------- finance ledger (books)

def ledger_lines(raw: DataFrame) -> DataFrame:
    """Ledger export rows without each file's title and header lines, found by content."""
    title = (
        F.col("entry_type_long").isNull() & F.col("source_short_name").isNull()
        & F.col("voucher_no").isNull() & F.col("voucher_date").isNull()
        & F.col("narration").isNull() & F.col("balance_sum").isNull()
    )
    # A header line may lack cells, but those it has name their own columns.
    names = HEADER_NAMES["ledger"].items()
    header = F.coalesce(*[F.col(column) for _, column in names]).isNotNull()
    for name, column in names:
        header &= F.coalesce(F.col(column) == name, F.lit(True))
    return raw.where(~(title | header))


def ledger_counted(ledger: str, entry_type: str) -> object:
    return F.coalesce(
        (F.col(ledger) == F.lit(COUNTED_LEDGER)) & (F.col(entry_type) == F.lit(COUNTED_ENTRY_TYPE)), F.lit(False)
    )


def ledger_clean(raw: DataFrame) -> DataFrame:
    """Typed ledger lines, flagging the card receivables the report counts."""
    return ledger_lines(raw).select(
        "src_file",
        "load_date",
        "ledger",
        "entry_type_long",
        "source_short_name",
        parse_amount_strict("balance_sum", "ledger balance_sum").alias("balance_sum"),
        ledger_counted("ledger", "entry_type_long").alias("counted"),
    )


def ledger_payments(raw: DataFrame, start: Day, end: Day | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Counted ledger lines of the range's exports; the export is trusted to hold one day."""
    end = end or start
    scanned = filter_business_date(raw, "load_date", start, end)
    kept = scanned.where(
        (F.col("ledger") == F.lit(COUNTED_LEDGER)) & (F.col("entry_type_long") == F.lit(COUNTED_ENTRY_TYPE))
    )
    return kept.select(
        F.col("load_date").alias("business_date"),
        F.col("source_short_name").alias("key"),
        parse_amount_strict("balance_sum", "ledger balance_sum").alias("amount"),
        *keep,
    )


def ledger_store_totals(payments: DataFrame) -> DataFrame:
    return sum_by(payments.withColumnRenamed("key", "store"), ["business_date", "store"], "amount", "ledger_amt")


# ---------------------------------------------------------------- POS collection export (books, file form)

def pos_collection_lines(raw: DataFrame) -> DataFrame:
    """Collection export rows without the closing Grand Total rows."""
    grand = (F.col("site_name") == F.lit(GRAND_TOTAL)) & F.col("mop").isNull()
    return raw.where(~F.coalesce(grand, F.lit(False)))


def pos_collection_clean(raw: DataFrame) -> DataFrame:
    return pos_collection_lines(raw).select(
        "src_file",
        "load_date",
        "site_name",
        _strict_int("till", "collection till").alias("till"),
        "mop",
        parse_amount_strict("collection", "collection amount").alias("collection"),
        _strict_int("bills", "collection bills").alias("bills"),
    )


def _strict_int(name: str, what: str):
    c = F.col(name)
    parsed = F.trim(c).try_cast("int")
    return F.when(c.isNull() | (F.trim(c) == ""), F.lit(None).cast("int")).otherwise(
        F.when(parsed.isNull(), F.raise_error(F.concat(F.lit(f"unreadable {what}: "), c))).otherwise(parsed)
    )


def pos_collection_payments(raw: DataFrame, start: Day, end: Day | None = None) -> DataFrame:
    end = end or start
    scanned = filter_business_date(raw, "load_date", start, end)
    kept = scanned.where(F.col("mop").isin(list(COUNTED_TENDERS)))
    return kept.select(
        F.col("load_date").alias("business_date"),
        F.col("site_name").alias("key"),
        parse_amount_strict("collection", "collection amount").alias("amount"),
    )


def pos_collection_store_totals(payments: DataFrame) -> DataFrame:
    return sum_by(payments.withColumnRenamed("key", "store"), ["business_date", "store"], "amount", "pos_amt")
