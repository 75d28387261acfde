"""Acquirer fee rates on made-up lines, including a short payout, blank and unreadable amounts."""

import datetime as dt
from decimal import Decimal

from tillrecon.plans import diagnostics


def test_fee_rates_and_payout_gaps(spark):
    # Made-up settlement lines: columns (load_date, card_type, gross, mdr, gst, net, payable).
    d = dt.date(2023, 12, 28)
    cols = "load_date date, card_type string, gross_amount string, mdr string, gst string, net_amount string, payable_amount string"
    rows = [
        (d, "VISA", "1000.00", "13.00", "2.34", "1000.00", "984.66"),  # paid by the rule
        (d, "VISA", "500.00", "6.50", "1.17", "500.00", "491.33"),  # paid 1.00 short
        (d, "VISA", "200.00", " ", "0.00", "200.00", "200.00"),  # blank MDR: not judged
        (d, None, "-100.00", "0", "0", "-100.00", "-100.00"),  # refund without a card type
        (d, "AMEX", "0.00", "0.00", "0.00", "0.00", "0.00"),  # zero sales: no rate
    ]
    got = {r.card_type: r for r in diagnostics.card_a_fee_rates(spark.createDataFrame(rows, cols)).collect()}
    visa = got["VISA"]
    assert visa.lines == 3
    assert visa.gross_amount == Decimal("1700.00") and visa.mdr == Decimal("19.50")
    assert visa.payable_gap_lines == 1 and visa.payable_gap_amt == Decimal("-1.00")
    assert abs(visa.mdr_rate - 19.5 / 1700) < 1e-12
    assert got[None].payable_gap_lines == 0 and got[None].mdr_rate == 0.0
    assert got["AMEX"].mdr_rate is None and got["AMEX"].payable_gap_amt == Decimal("0.00")


def test_card_b_fee_rates_skip_unreadable_texts(spark):
    # Made-up acquirer B lines: columns (load_date, merchant_id, domestic, international, mdr).
    d = dt.date(2023, 12, 28)
    cols = "load_date date, merchant_id string, domestic_amt string, intnl_amt string, mdr_amt string"
    rows = [
        (d, "MB1", "1000.00", None, "12.00"),
        (d, "MB1", "n/a", "500.00", "6.00"),  # unreadable domestic amount counts 0
        (d, "MB1", "200.00", "0.00", "-"),  # unreadable MDR
        (d, "MB2", "0.00", None, None),  # zero sales: no rate
    ]
    got = {r.merchant_id: r for r in diagnostics.card_b_fee_rates(spark.createDataFrame(rows, cols)).collect()}
    mb1 = got["MB1"]
    assert (mb1.lines, mb1.sales, mb1.mdr, mb1.unread_mdr_lines) == (3, Decimal("1700.00"), Decimal("18.00"), 1)
    assert abs(mb1.mdr_rate - 18 / 1700) < 1e-12
    assert got["MB2"].mdr_rate is None and got["MB2"].mdr == Decimal("0.00")
