"""Wallet non-success lines on made-up rows, including a NULL status and a signed refund."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillrecon import jobs
from tillrecon.plans import diagnostics, feeds
from tillrecon.plans.mapping import master_map_ingest
from tillrecon.sources.files import HEADER_NAMES
from tillrecon.sources.tables import Tables
from tillrecon.streaming.jobs import wallet_store_day_totals


def test_wallet_refund_lines(spark):
    # Made-up wallet lines, quoted with apostrophes as the provider writes them.
    d = dt.date(2023, 12, 28)
    cols = "load_date date, status string, amount string"
    rows = [
        (d, "'SUCCESS'", "'100.00'"),  # a payment: not listed
        (d, "'REFUND'", "'-40.50'"),
        (d, "'REFUND'", "'12.25'"),
        (d, None, "'7.00'"),
        (d, "'FAILED'", "'abc'"),  # unreadable amount
    ]
    got = {r.status: r for r in diagnostics.wallet_refund_lines(spark.createDataFrame(rows, cols)).collect()}
    assert set(got) == {"REFUND", None, "FAILED"}
    assert (got["REFUND"].lines, got["REFUND"].amount_ref, got["REFUND"].amount_signed) == (2, Decimal("52.75"), Decimal("-28.25"))
    assert got[None].amount_ref == Decimal("7.00")
    assert got["FAILED"].amount_ref == Decimal("0.00") and got["FAILED"].amount_signed is None


def test_ledger_headers_are_known_by_the_cells_they_have(spark):
    # Made-up lines of a ledger export: a title, header lines that lack cells, and data.
    d, names = dt.date(2023, 12, 28), ["Ledger", "Entry type long", "Source Short Name", "Voucher No", "Voucher Date", "Narration", "Balance SUM"]
    headers = [names, [None, *names[1:]], [*names[:-1], None], [None] * 6 + ["Balance SUM"], [None, "Entry type long", *[None] * 5]]
    data = [["Ledger", None, "S1", None, None, None, "1.00"], ["Credit Card Receivable", "POS Journal", "S2", None, None, "Narration", " "]]
    rows = [("f", d, *cells) for cells in [["Collection summary", *[None] * 6], *headers, *data]]
    raw = spark.createDataFrame(rows, "src_file string, load_date date, " + ", ".join(f"{c} string" for c in HEADER_NAMES["ledger"].values()))
    got = {(r.ledger, r.source_short_name, r.balance_sum, r.counted) for r in feeds.ledger_clean(raw).collect()}
    assert got == {("Ledger", "S1", Decimal("1.00"), False), ("Credit Card Receivable", "S2", None, True)}


def test_refunds_and_payments_add_up_to_the_store_day_totals(spark, small):
    t = Tables(spark, small)
    refunds = jobs.wallet_refund_lines_by_store(spark, small)
    paid = wallet_store_day_totals(t.wallet_payments.where("replace(status, \"'\", '') = 'SUCCESS'"), master_map_ingest(t.master_map))
    both = refunds.select("store", "txn_day", "lines", "amount_ref").unionByName(
        paid.select("store", "txn_day", "lines", F.col("wallet_amt").alias("amount_ref"))
    )
    total = lambda df, amount: {tuple(r) for r in df.groupBy("store", "txn_day").agg(F.sum("lines"), F.sum(amount)).collect()}
    assert refunds.count() > 0 and refunds.where("status = 'SUCCESS'").isEmpty()
    assert total(both, "amount_ref") == total(wallet_store_day_totals(t.wallet_payments, master_map_ingest(t.master_map)), "wallet_amt")


def test_control_totals_are_added_up_while_the_report_is_written(spark, small, tmp_path):
    jobs.daily_store_reconciliation(spark, small, report_root=str(tmp_path / "reports"))
    kept = spark.read.parquet(str(tmp_path / "reports_control_totals")).select("feed", "input_amt", "mapped_amt", "gap")
    want = jobs.feed_control_totals(spark, small).select("feed", "input_amt", "mapped_amt", "gap")
    assert {tuple(r) for r in kept.collect()} == {tuple(r) for r in want.collect()}
