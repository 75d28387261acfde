"""Payouts: what closes the open ones, and the forecast of the coming week. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from tillrecon import jobs
from tillrecon.plans import payouts

PAYOUTS = "payout_line_id bigint, feed string, line_ref string, paid_amt decimal(18,2), payout_ref string, payout_date date"
BANK = "entry_id bigint, value_date date, bank_ref string, credit_amt decimal(18,2), debit_amt decimal(18,2)"


def day(n: int) -> dt.date:
    return dt.date(2023, 12, n)


def test_open_payouts_are_closed_by_the_one_item_that_fits(spark):
    lines = spark.createDataFrame([
        (1, "card_a", "a", Decimal(100), "P1", day(5)),    # never banked: entry 11 fits, entry 10 is too early
        (2, "card_a", "b", Decimal(70), "P2", day(5)),     # two entries fit
        (3, "card_b", "c", Decimal(40), "P3", day(6)),     # P3 and P4 could both have entry 14
        (4, "card_b", "d", Decimal(40), "P4", day(7)),
        (5, "wallet", "e", Decimal(20), "P5", day(8)),     # banked 25: line 6 is missing; line 7 is another provider's
        (6, "wallet", "f", Decimal(5), " ", day(8)),
        (7, "card_a", "g", Decimal(5), None, day(8)),
        (8, "finance", "h", Decimal(9), None, day(9)),     # P6 has no lines, so any line of its money fits
        (9, "card_a", "i", Decimal(1), "P7", day(9)),      # balanced
    ], PAYOUTS)
    bank = spark.createDataFrame([
        (10, day(4), None, Decimal(100), None), (11, day(5), "", Decimal(110), Decimal(10)),
        (12, day(6), None, Decimal(70), None), (13, day(7), None, Decimal(70), None), (14, day(9), None, Decimal(40), None),
        (15, day(8), "p5 ", Decimal(25), None), (16, day(9), "P6", Decimal(9), None), (17, day(9), "P7", Decimal(1), None),
    ], BANK)
    opened = payouts.open_payouts(payouts.payout_bank_reconciliation(lines, bank))
    out = {r.payout_ref: (int(r.gap), r.candidates, r.source, r.item_id) for r in payouts.open_payout_matches(opened, lines, bank).collect()}
    assert out == {
        "P1": (100, 1, "bank", 11), "P2": (70, 2, None, None), "P3": (40, 1, None, None), "P4": (40, 1, None, None),
        "P5": (-5, 1, "payout_line", 6), "P6": (-9, 1, "payout_line", 8),
    }


def test_no_money_leaves_the_trail(spark, small):
    trail = jobs.store_money_trail(spark, small).groupBy("feed").agg(F.sum("due_amt").alias("due"), F.sum("paid_amt").alias("paid"))
    sums = {r.feed: r for r in trail.collect()}
    paid = duckdb.sql(f"SELECT feed, sum(paid_amt) FROM '{small}/payout_lines.parquet' GROUP BY 1").fetchall()
    invoices = f"SELECT DISTINCT * EXCLUDE (src_file, load_date) FROM '{small}/finance_invoices.parquet'"
    due = duckdb.sql(f"SELECT sum(CAST(invoice_amt AS DECIMAL(18,2))) FROM ({invoices}) WHERE trim(invoice_amt) <> ''").fetchall()
    assert {feed: r.paid for feed, r in sums.items()} == dict(paid) and sums["finance"].due == due[0][0]


def test_forecast_takes_the_weekday_and_nothing_later(spark):
    rows = [(i, "card_a", "x", Decimal(30 if d.weekday() == 0 else 10), "P", d)
            for i, d in enumerate(day(4) + dt.timedelta(n) for n in range(21)) if d.weekday() != 6]
    rows += [(90, "wallet", "y", None, "P", day(24)), (91, "wallet", "y", Decimal(8), "P", day(23))]
    later = [(99, "card_a", "z", Decimal(10**6), "P", day(25)), (98, "finance", "z", Decimal(5), "P", day(26))]
    out = payouts.payout_forecast(spark.createDataFrame(rows + later, PAYOUTS), day(24)).collect()
    got = {(r.feed, r.payout_date.day): r.expected_amt for r in out}
    assert len(out) == 14 and {d: got["card_a", d] for d in range(25, 32)} == {25: 30, 26: 10, 27: 10, 28: 10, 29: 10, 30: 10, 31: 0}
    assert got["wallet", 30] == 8 and got["wallet", 31] == 0 and got["wallet", 27] == 4


def test_forecast_error_is_small(spark, data_root):
    folder = f"{data_root}/sf0.1"
    actual = dict(((f, d), float(a)) for f, d, a in duckdb.sql(
        f"SELECT feed, payout_date, sum(paid_amt) FROM '{folder}/payout_lines.parquet' WHERE payout_date BETWEEN '2023-12-25' AND '2023-12-31' GROUP BY ALL").fetchall())
    rows = jobs.payout_forecast(spark, folder).collect()
    assert sum(abs(r.expected_amt - actual.get((r.feed, r.payout_date), 0)) for r in rows) < 0.2 * sum(actual.values())
