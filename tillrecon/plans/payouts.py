"""Payouts followed from the settlement line to the bank statement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillrecon.functions.amounts import MONEY, add_amounts, comma_tolerant_amount, fill_zero, zero
from tillrecon.functions.dates import as_date, parse_date, parse_iso_timestamp, parse_timestamp
from tillrecon.functions.text import strip_apostrophes
from tillrecon.rules import EXCLUDED_STORES
from tillrecon.sources.tables import Tables


def _reference(c: str) -> Column:
    """A bank reference without outer white space and in capitals; a blank one is NULL."""
    return F.nullif(F.upper(F.regexp_replace(c, r"^\s+|\s+$", "")), F.lit(""))


def payout_bank_reconciliation(payouts: DataFrame, bank: DataFrame) -> DataFrame:
    """What the providers advised and what the bank credited, per payout reference.

    Entries of a reference are netted, so a payout credited in parts, or taken back
    and credited again, still matches. Lines without a reference form one row, ``unreferenced``.
    """
    none = F.lit(None)
    advised = payouts.select(
        _reference("payout_ref").alias("payout_ref"), "feed", "payout_date",
        F.col("paid_amt").alias("advised"), none.cast(MONEY).alias("banked"), F.lit(True).alias("is_advice"),
    )
    banked = bank.select(
        _reference("bank_ref").alias("payout_ref"), none.cast("string").alias("feed"), none.cast("date").alias("payout_date"),
        none.cast(MONEY).alias("advised"), (fill_zero("credit_amt") - fill_zero("debit_amt")).cast(MONEY).alias("banked"),
        F.lit(False).alias("is_advice"),
    )
    per_ref = advised.unionByName(banked).groupBy("payout_ref").agg(
        F.sort_array(F.collect_set("feed")).alias("feeds"),
        F.min("payout_date").alias("payout_date"),
        F.count_if("is_advice").alias("lines"),
        fill_zero(F.sum("advised").cast(MONEY)).alias("advised_amt"),
        fill_zero(F.sum("banked").cast(MONEY)).alias("banked_amt"),
        F.count_if(~F.col("is_advice")).alias("_entries"),
    )
    gap = (F.col("advised_amt") - F.col("banked_amt")).cast(MONEY)
    status = (
        F.when(F.col("payout_ref").isNull(), "unreferenced")
        .when(F.col("_entries") == 0, "not_banked")
        .when(F.col("lines") == 0, "not_advised")
        .when(gap == 0, "matched")
        .otherwise("differs")
    )
    return per_ref.withColumn("gap", gap).withColumn("status", status).drop("_entries")


def _amount(c: str) -> Column:
    return fill_zero(comma_tolerant_amount(strip_apostrophes(c)))


def settlement_lines(tables: Tables) -> DataFrame:
    """(feed, line_ref, due, id, txn_day) of every provider line; a line landed again in another file counts once."""
    lines = {
        "card_a": (
            F.col("rrn"), _amount("payable_amount"),
            strip_apostrophes("tid"), F.to_date(parse_iso_timestamp(F.col("tran_date"), "acquirer A tran_date")),
        ),
        "card_b": (
            F.concat("terminal_number", F.lit("-"), "approval_code"),
            add_amounts(_amount("domestic_amt"), _amount("intnl_amt")) - _amount("mdr_amt"),
            F.col("terminal_number"), parse_date(F.col("tran_date"), "acquirer B tran_date", padded=True),
        ),
        "finance": (
            F.col("invoice_no"), _amount("invoice_amt"),
            F.col("supplier_id"), parse_date(strip_apostrophes("invoice_date"), "finance invoice_date"),
        ),
        "wallet": (
            strip_apostrophes("txn_id"), _amount("amount"),
            strip_apostrophes("original_mid"), F.to_date(parse_timestamp(strip_apostrophes("transaction_date"), "wallet transaction_date")),
        ),
    }
    out = None
    for feed, (ref, due, key, day) in lines.items():
        once = tables.feed(feed).drop("src_file", "load_date").distinct()
        part = once.select(
            F.lit(feed).alias("feed"), ref.alias("line_ref"), due.cast(MONEY).alias("due"), key.alias("id"), day.alias("txn_day")
        )
        out = part if out is None else out.unionByName(part)
    return out


def settlement_payout_gaps(tables: Tables) -> DataFrame:
    """Settlement references whose amount due differs from what their payout lines paid."""
    due = settlement_lines(tables).select(
        "feed", "line_ref", "due", zero().alias("paid"), F.lit(None).cast("date").alias("payout_date"), F.lit(1).alias("line")
    )
    paid = tables.payout_lines.select(
        "feed", "line_ref", zero().alias("due"), fill_zero("paid_amt").alias("paid"), "payout_date", F.lit(0).alias("line")
    )
    per_ref = due.unionByName(paid).groupBy("feed", "line_ref").agg(
        F.sum("line").alias("lines"),
        F.sum("due").cast(MONEY).alias("due_amt"),
        F.sum("paid").cast(MONEY).alias("paid_amt"),
        F.max("payout_date").alias("last_payout_date"),
    )
    return per_ref.where(F.col("due_amt") != F.col("paid_amt")).select(
        "feed", "line_ref", "lines", "due_amt", "paid_amt",
        (F.col("due_amt") - F.col("paid_amt")).cast(MONEY).alias("open_amt"), "last_payout_date",
    )


def open_receivables_by_day(report: DataFrame) -> DataFrame:
    """Booked sales still unpaid at the end of the report's dates, on the day they were booked.

    ``report`` has one row per (business_date, store). All a store received pays its
    oldest sales first. A store has one row per date, so its window stays small.
    """
    books = F.col("pos_amt") + F.col("ledger_amt")
    dated = Window.partitionBy("store").orderBy("business_date")
    whole = dated.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    booked = F.sum(books).over(dated.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    unpaid = F.greatest(booked - F.sum("total_received").over(whole), F.lit(0))
    running = report.select("business_date", "store", books.cast(MONEY).alias("books_amt"), unpaid.alias("_unpaid"))
    opened = F.col("_unpaid") - F.coalesce(F.lag("_unpaid").over(dated), F.lit(0))
    return running.select("business_date", "store", "books_amt", opened.cast(MONEY).alias("open_amt")).where("open_amt <> 0")


def open_payouts(reconciled: DataFrame) -> DataFrame:
    """The references of :func:`payout_bank_reconciliation` that the bank statement leaves open."""
    return reconciled.where("payout_ref is not null and gap <> 0").select("payout_ref", "gap", "feeds", "payout_date", "lines")


def open_payout_matches(opened: DataFrame, payouts: DataFrame, bank: DataFrame) -> DataFrame:
    """What closes each open payout: a bank entry or a payout line that carries no reference.

    A bank entry closes a payout if its net credit is the gap and it isn't dated before the payout;
    a payout line if it is the missing money, of the same date and provider. References without payout
    lines have neither date nor provider to compare. An item is named only where it is the one way
    to close a payout that it alone can close.

    Payouts and items are counted by amount and date before they meet, so an amount that very many
    of them share costs a row per date, not one per pair.
    """
    loose = _reference("ref").isNull()
    entries = (
        bank.select("entry_id", "value_date", F.col("bank_ref").alias("ref"), (fill_zero("credit_amt") - fill_zero("debit_amt")).cast(MONEY).alias("gap"))
        .where(loose).groupBy("gap", F.col("value_date").alias("day"))
        .agg(F.count("*").alias("items"), F.min("entry_id").alias("item_id"), F.lit(0).cast("bigint").alias("refs"))
    )
    waiting = opened.groupBy("gap", F.col("payout_date").alias("day")).agg(
        F.lit(0).cast("bigint").alias("items"), F.lit(None).cast("bigint").alias("item_id"), F.count("*").alias("refs")
    )
    by_day = Window.partitionBy("gap").orderBy("day")  # payouts without a date come first: any entry may follow them
    days = entries.unionByName(waiting).groupBy("gap", "day").agg(
        F.sum("items").alias("items"), F.min("item_id").alias("item_id"), F.sum("refs").alias("refs")
    )
    later = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    from_bank = (
        days.withColumn("closes", F.sum("refs").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .select(
            "gap", F.col("day").alias("payout_date"), "refs", F.sum("items").over(later).alias("items"), F.max("item_id").over(later).alias("item_id"),
            F.max(F.when(F.col("items") > 0, F.col("closes"))).over(later).alias("closes"),
        )
        .where("refs > 0 and items > 0").drop("refs").withColumn("source", F.lit("bank"))
    )

    place = ["gap", "payout_date", "feed"]
    lines = payouts.select("payout_line_id", "feed", "payout_date", F.col("payout_ref").alias("ref"), (-fill_zero("paid_amt")).cast(MONEY).alias("gap")).where(loose)
    placed = opened.select("payout_ref", "gap", "payout_date", F.explode_outer("feeds").alias("feed"))
    refs = placed.groupBy(*place).agg(F.count("*").alias("refs"))
    anywhere = refs.where("feed is null").select("gap", F.col("refs").alias("elsewhere"))
    at = lines.groupBy(*place).agg(F.count("*").alias("items"), F.min("payout_line_id").alias("item_id"))
    at = at.join(refs, place, "left").join(anywhere, "gap", "left")
    at = at.select(*place, "items", "item_id", (F.coalesce("refs", F.lit(0)) + F.coalesce("elsewhere", F.lit(0))).alias("closes"))
    whole = at.groupBy("gap").agg(
        F.lit(None).cast("date").alias("payout_date"), F.lit(None).cast("string").alias("feed"),
        F.sum("items").alias("items"), F.min("item_id").alias("item_id"), F.max("closes").alias("closes"),
    )
    at = at.unionByName(whole).select(F.struct(*place).alias("place"), "items", "item_id", "closes")
    from_lines = placed.select("payout_ref", F.struct(*place).alias("place")).join(at, "place").select(
        "payout_ref", "items", "item_id", "closes", F.lit("payout_line").alias("source")
    )

    dated = F.struct("gap", "payout_date").alias("at")
    from_bank = opened.select("payout_ref", dated).join(from_bank.select(dated, "items", "item_id", "closes", "source"), "at").drop("at")
    ways = from_bank.unionByName(from_lines).groupBy("payout_ref").agg(
        F.sum("items").alias("candidates"), F.max(F.struct("source", "item_id", "closes")).alias("only")
    )
    sole = (F.col("candidates") == 1) & (F.col("only.closes") == 1)
    return opened.select("payout_ref", "gap").join(ways, "payout_ref", "left").select(
        "payout_ref", "gap", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(sole, F.col("only.source")).alias("source"), F.when(sole, F.col("only.item_id")).alias("item_id"),
    )


def store_money_trail(lines: DataFrame, mapping: DataFrame, payouts: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Money due, paid out and received by the bank, per provider, sale day and store.

    ``lines`` are those of :func:`settlement_lines`, ``reconciled`` the result of
    :func:`payout_bank_reconciliation`. Each line belongs to the first store that the mapping names for
    its id; lines without one, and payouts that no settlement line explains, are kept under NULL. A payout
    line follows the settlement line of its reference: of several, the earliest, then the first store.
    """
    stores = mapping.where("is_first and map_key is not null").select("feed", F.col("map_key").alias("id"), "store")
    for feed, placeholders in EXCLUDED_STORES.items():
        stores = stores.where(~((F.col("feed") == feed) & F.coalesce(F.col("store").isin(list(placeholders)), F.lit(False))))
    due = lines.groupBy("feed", "line_ref", "id", "txn_day").agg(F.sum("due").alias("due")).join(stores, ["feed", "id"], "left")

    order = F.struct(F.col("txn_day").isNull(), "txn_day", F.col("store").isNull(), "store")
    sale = due.where("line_ref is not null").groupBy("feed", "line_ref").agg(F.min(order).alias("sale"))
    received = reconciled.where("payout_ref is not null and (status = 'matched' or status = 'differs' and gap < 0)").select("payout_ref", F.lit(True).alias("received"))
    paid = (
        payouts.select("feed", "line_ref", _reference("payout_ref").alias("payout_ref"), fill_zero("paid_amt").alias("paid"))
        .join(received, "payout_ref", "left").groupBy("feed", "line_ref")
        .agg(F.sum("paid").alias("paid"), F.sum(F.when(F.col("received"), F.col("paid"))).alias("banked"))
        .join(sale, ["feed", "line_ref"], "left")
    )
    nothing = F.lit(None).cast(MONEY)
    both = due.select("feed", "txn_day", "store", "due", nothing.alias("paid"), nothing.alias("banked")).unionByName(
        paid.select("feed", F.col("sale.txn_day").alias("txn_day"), F.col("sale.store").alias("store"), nothing.alias("due"), "paid", "banked")
    )
    return both.groupBy("feed", "txn_day", "store").agg(
        *[fill_zero(F.sum(c).cast(MONEY)).alias(f"{c}_amt") for c in ("due", "paid", "banked")]
    )


def payout_forecast(payouts: DataFrame, known_until: dt.date | str, days: int = 7) -> DataFrame:
    """Expected payouts of each provider on each of the ``days`` after ``known_until``.

    Providers pay by the calendar: nothing on Sundays, and the weekend's sales on Monday. So a day is
    expected to bring the median of the same weekday's payouts since the provider's first one, days
    without a payout counting 0; a weekday not seen yet brings the mean of all days.
    """
    last = F.lit(as_date(known_until))
    paid = payouts.where(F.col("payout_date") <= last).groupBy("feed", "payout_date").agg(F.sum(fill_zero("paid_amt")).cast("double").alias("paid"))
    day = F.explode(F.sequence("first", F.date_add(last, days))).alias("payout_date")
    calendar = paid.groupBy("feed").agg(F.min("payout_date").alias("first")).select("feed", day)
    past = calendar.where(F.col("payout_date") <= last).join(paid, ["feed", "payout_date"], "left").select(
        "feed", F.weekday("payout_date").alias("weekday"), F.coalesce("paid", F.lit(0.0)).alias("paid")
    )
    usual = past.groupBy("feed", "weekday").agg(F.median("paid").alias("usual"))
    mean = past.groupBy("feed").agg(F.avg("paid").alias("mean"))
    ahead = calendar.where(F.col("payout_date") > last).withColumn("weekday", F.weekday("payout_date"))
    return ahead.join(usual, ["feed", "weekday"], "left").join(mean, "feed").select(
        "feed", "payout_date", F.coalesce("usual", "mean").alias("expected_amt")
    )
