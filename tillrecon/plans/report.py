"""The reconciliation report: six feeds' store totals lined up per store and day.

``total_received = card_a + card_b + finance + wallet`` with an absent feed
counted 0, and ``difference = pos + ledger - total_received``. By default the
difference is formed only where the store has both a pos and a ledger row and
is 0 otherwise (a store missing from a book feed reads as balanced);
``missing_books="zero"`` counts absent book feeds as 0 first, so the real gap
shows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillrecon.functions.amounts import MONEY, add_amounts, fill_zero
from tillrecon.functions.report import difference, variance_direction
from tillrecon.operators.joins import align_feeds
from tillrecon.operators.relational import filter_nonzero
from tillrecon.plans import feeds
from tillrecon.plans.audit import failed_days
from tillrecon.plans.mapping import feed_mapping, master_map_ingest
from tillrecon.rules import REPORT_FEEDS
from tillrecon.sources.tables import Tables

Day = dt.date | str

REPORT_COLUMNS = (
    "store", "pos_amt", "ledger_amt", "card_a_amt", "card_b_amt", "finance_amt", "wallet_amt",
    "total_received", "difference",
)

REPORT_DDL = ", ".join(
    ["store string"] + [f"{c} decimal(18,2)" for c in REPORT_COLUMNS[1:]]
)


@dataclass(frozen=True)
class Options:
    """Report variants.

    ``basis``: date provider lines by landing folder (``"load"``) or by their own
    transaction day (``"txn"``). ``dedupe_mappings``: count a repeated acquirer B
    terminal or finance dealer id once, for its first store. ``wallet_amount``:
    ``"fragments"`` (sum of the decimal numbers in the text) or ``"signed"``.
    ``missing_books``: ``"both_books"`` (a difference only where the store has
    both a pos and a ledger row) or ``"zero"`` (absent book feeds count 0).
    """

    basis: str = "load"
    dedupe_mappings: bool = False
    wallet_amount: str = "fragments"
    missing_books: str = "both_books"


def mapping_table(tables: Tables, mapping: DataFrame | None = None) -> DataFrame:
    return mapping if mapping is not None else master_map_ingest(tables.master_map)


def feed_payments(tables: Tables, start: Day, end: Day, opts: Options = Options(), origin: bool = False) -> dict[str, DataFrame]:
    """Each feed's kept lines, before any mapping, as (business_date, key, amount).

    ``origin`` adds what a line arrived with: a tender's ``posted_at``, the others' ``src_file``.
    """
    b = opts.basis
    posted, file = (("posted_at",), ("src_file",)) if origin else ((), ())
    return {
        "pos": feeds.pos_payments(tables.pos_tenders, start, end, posted),
        "ledger": feeds.ledger_payments(tables.ledger_entries, start, end, file),
        "card_a": feeds.card_a_payments(tables.card_a_settlements, start, end, b, file),
        "card_b": feeds.card_b_payments(tables.card_b_settlements, start, end, b, file),
        "finance": feeds.finance_payments(tables.finance_invoices, start, end, b, file),
        "wallet": feeds.wallet_payments(tables.wallet_payments, start, end, b, opts.wallet_amount, file),
    }


def summed_payments(payments: dict[str, DataFrame]) -> DataFrame:
    """One row per (feed, business_date, key): all that a report needs of its lines, whatever the mapping."""
    out = None
    for feed, df in payments.items():
        part = df.groupBy(F.lit(feed).alias("feed"), "business_date", F.col("key").cast("string").alias("key")).agg(F.sum("amount").cast(MONEY).alias("amount"))
        out = part if out is None else out.unionByName(part)
    return out


def payments_of(summed: DataFrame) -> dict[str, DataFrame]:
    """The feeds of a :func:`summed_payments` table."""
    pay = {feed: summed.where(F.col("feed") == feed).drop("feed") for feed in REPORT_FEEDS}
    pay["pos"] = pay["pos"].withColumns({"key": F.col("key").cast("bigint"), "bill_date": F.lit(None).cast("timestamp_ntz")})
    return pay


def feed_store_totals(
    tables: Tables, start: Day, end: Day, opts: Options = Options(), mapping: DataFrame | None = None, control: ControlTotals | None = None,
    payments: dict[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Each feed's per-(business_date, store) total, keyed by feed name; ``control`` adds up what goes in and out.

    ``payments`` replaces the range's :func:`feed_payments`, such as by :func:`summed_payments`.
    """
    m = mapping_table(tables, mapping)
    pay = payments or feed_payments(tables, start, end, opts)
    pay = control.watch_payments(pay) if control else pay
    first = True if opts.dedupe_mappings else None
    pos = feeds.pos_store_totals(pay["pos"], tables.sites).select("business_date", "store", "pos_amt")
    totals = {
        "pos": pos,
        "ledger": feeds.ledger_store_totals(pay["ledger"]),
        "card_a": feeds.card_a_store_totals(pay["card_a"], feed_mapping(m, "card_a")),
        "card_b": feeds.card_b_store_totals(pay["card_b"], feed_mapping(m, "card_b", first), start, end),
        "finance": feeds.finance_store_totals(pay["finance"], feed_mapping(m, "finance", first)),
        "wallet": feeds.wallet_store_totals(pay["wallet"], feed_mapping(m, "wallet")),
    }
    return control.watch_totals(totals) if control else totals


class ControlTotals:
    """Money that each feed brings and that reaches a store, added up while a report is written."""

    def __init__(self) -> None:
        self.read = {feed: Observation() for feed in REPORT_FEEDS}
        self.mapped = {feed: Observation() for feed in REPORT_FEEDS}

    def watch_payments(self, payments: dict[str, DataFrame]) -> dict[str, DataFrame]:
        total = F.sum(fill_zero("amount")).alias("total")
        return {feed: df.observe(self.read[feed], total) for feed, df in payments.items()}

    def watch_totals(self, totals: dict[str, DataFrame]) -> dict[str, DataFrame]:
        total = lambda feed: F.sum(F.when(F.col("store").isNotNull(), F.col(f"{feed}_amt"))).alias("total")
        return {feed: df.observe(self.mapped[feed], total(feed)) for feed, df in totals.items()}

    def table(self, spark: SparkSession) -> DataFrame:
        """``feed, input_amt, mapped_amt, gap``, once the report is written."""
        rows = [(feed, self.read[feed].get["total"] or 0, self.mapped[feed].get["total"] or 0) for feed in REPORT_FEEDS]
        money = [(feed, Decimal(a), Decimal(b), Decimal(a) - Decimal(b)) for feed, a, b in rows]
        return spark.createDataFrame(money, "feed string, input_amt decimal(18,2), mapped_amt decimal(18,2), gap decimal(18,2)")


def aligned_totals(totals: dict[str, DataFrame]) -> DataFrame:
    """Store totals of all feeds in one row per (business_date, store), with presence flags."""
    return align_feeds({f: totals[f] for f in REPORT_FEEDS}, ["business_date", "store"])


def reconcile(totals: dict[str, DataFrame], missing_books: str = "both_books") -> DataFrame:
    """The nine report columns plus ``business_date`` from per-feed store totals."""
    return report_rows(aligned_totals(totals), missing_books)


def report_rows(aligned: DataFrame, missing_books: str = "both_books", keep: tuple[str, ...] = ()) -> DataFrame:
    """The report of each row of :func:`aligned_totals`; ``keep`` adds columns of it."""
    received = add_amounts(*[f"{f}_amt" for f in ("card_a", "card_b", "finance", "wallet")])
    books = add_amounts("pos_amt", "ledger_amt")
    if missing_books == "both_books":
        diff = difference(books, received, F.col("pos_present") & F.col("ledger_present"))
    elif missing_books == "zero":
        diff = difference(books, received)
    else:
        raise ValueError(f"missing_books must be 'both_books' or 'zero', not {missing_books!r}")
    return aligned.select(
        "business_date",
        "store",
        *[fill_zero(f"{f}_amt").alias(f"{f}_amt") for f in REPORT_FEEDS],
        received.cast(MONEY).alias("total_received"),
        diff.alias("difference"),
        *keep,
    )


def reconciliation(
    tables: Tables,
    start: Day,
    end: Day | None = None,
    opts: Options = Options(),
    mapping: DataFrame | None = None,
    skip_failed_days: bool = True,
    control: ControlTotals | None = None,
    payments: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Reports of every business date in ``[start, end]``, one plan for the whole range.

    Dates with a landed file that fails an audit have no rows (see
    :func:`tillrecon.plans.audit.failed_days` for what was skipped and why).
    """
    end = end or start
    report = reconcile(feed_store_totals(tables, start, end, opts, mapping, control, payments), opts.missing_books)
    if skip_failed_days:
        bad = failed_days(tables.landing_files, start, end).select("business_date")
        report = report.join(bad, "business_date", "left_anti")
    return report


def store_variances(report: DataFrame) -> DataFrame:
    """Stores with a non-zero difference and the gap's direction (the data behind the chart)."""
    keys = ["business_date"] if "business_date" in report.columns else []
    return filter_nonzero(report, "difference").select(
        *keys, "store", "difference", variance_direction("difference").alias("direction")
    )
