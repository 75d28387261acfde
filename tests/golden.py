"""A small hand-made landing of one business day (2023-12-28), every row invented for the tests.

Each feed holds a few lines chosen so that every rule of the report shows:
unmapped ids, repeated and idle mapping rows, the placeholder store, junk and
comma amounts, lines of other days, a store missing from a book feed, and a
store present with a blank amount.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

D = dt.date(2023, 12, 28)

SCHEMAS = {
    "card_a_settlements": "src_file string, load_date date, mid string, tid string, tran_date string, card_no string, "
    "card_type string, approval_code string, rrn string, gross_amount string, mdr string, gst string, "
    "net_amount string, payable_amount string",
    "card_b_settlements": "src_file string, load_date date, merchant_id string, terminal_number string, tran_date string, "
    "settle_date string, card_number string, approval_code string, domestic_amt string, intnl_amt string, mdr_amt string",
    "finance_invoices": "src_file string, load_date date, supplier_id string, invoice_no string, invoice_date string, "
    "loan_ref string, product string, tenure string, invoice_amt string",
    "wallet_payments": "src_file string, load_date date, original_mid string, txn_id string, transaction_date string, "
    "amount string, status string, pay_mode string, device_sn string, remarks string",
    "ledger_entries": "src_file string, load_date date, ledger string, entry_type_long string, source_short_name string, "
    "voucher_no string, voucher_date string, narration string, balance_sum string",
    "pos_collections": "src_file string, load_date date, site_name string, till string, mop string, collection string, bills string",
    "pos_tenders": "tender_id bigint, site_code bigint, till_no int, bill_no string, bill_date timestamp_ntz, "
    "mop_desc string, base_amt decimal(18,2), posted_at timestamp_ntz",
    "sites": "site_code bigint, short_name string, site_name string, site_type string, city string, state string, "
    "opened_on date, closed_on date",
    "master_map": "sheet_no int, sheet_name string, ordinal bigint, map_key string, store string, remarks string",
    "landing_files": "path string, feed string, load_date date, file_name string, size_bytes bigint, "
    "modified_at timestamp_ntz, checksum string, header_cells array<string>",
}


def _ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def rows() -> dict[str, list[tuple]]:
    fa, fb, ff, fw, fl, fp = (
        "landing/card_a/2023-12-28/a.csv", "landing/card_b/2023-12-28/b.xlsb", "landing/finance/2023-12-28/f.xlsx",
        "landing/wallet/2023-12-28/w.csv", "landing/ledger/2023-12-28/l.csv", "landing/pos_export/2023-12-28/p.xlsx",
    )
    card_a = [
        ("'1001", "2023-12-28 10:00:00", "100.00"),
        ("'1001", "2023-12-27 23:59:59", "999.00"),
        ("'1002", "2023-12-28 11:00:00", "200.00"),
        ("'1003", "2023-12-28 12:00:00", "50.00"),
        ("'1999", "2023-12-28 13:00:00", "70.00"),
    ]
    card_b = [("2001", "40.00", "10.00"), ("2001", "5.00", "abc"), ("2002", "30.00", None), ("2003", "500.00", "0"), ("2999", "60.00", "0")]
    finance = [("3001", "'28/12/2023", "300.00"), ("3001", "'27/12/2023", "888.00"), (None, "'28/12/2023", "11.00")]
    wallet = [
        ("'M1'", "'28-12-2023 09:00:00'", "'20.50'"),
        ("'M1'", "'28-12-2023 09:05:00'", "'100'"),
        ("'M2'", "'28-12-2023 10:00:00'", "'1,234.50'"),
        ("'M2'", "'28-12-2023 10:05:00'", "'-5.25'"),
        ("'M2'", "'29-12-2023 00:00:00'", "'7.00'"),
        ("'M9'", "'28-12-2023 11:00:00'", "'9.00'"),
    ]
    pos = [
        (1, "Credit Card", "400.00", "2023-12-28 00:00:00"),
        (1, "Paytm_EDC_1", "25.50", "2023-12-28 23:59:59"),
        (1, "Cash", "77.00", "2023-12-28 12:00:00"),
        (2, "Credit Card", "450.00", "2023-12-28 12:00:00"),
        (3, "Credit Card", "80.00", "2023-12-28 12:00:00"),
        (3, "Credit Card", "5.00", "2023-12-29 00:00:00"),
        (7, "Credit Card", "10.00", "2023-12-28 12:00:00"),
        (99, "Credit Card", "33.00", "2023-12-28 12:00:00"),
    ]
    ledger = [
        ("Credit Card Receivable", "POS Journal", "S1", "50.00"),
        ("Credit Card Receivable", "POS Journal", "S2", "20.00"),
        ("Cash", "POS Journal", "S2", "15.00"),
        ("Credit Card Receivable", "Manual", "S2", "16.00"),
        ("Credit Card Receivable", "POS Journal", "S7", None),
    ]
    mapping = (
        [(11, "ACQ A TID", o, k, s) for o, k, s in [(1, "1001", "S1"), (2, "1002", "S2"), (3, "1002", "S9"), (4, "1003", "S3")]]
        + [(4, "ACQ B TID", o, k, s) for o, k, s in [(1, "2001", "S1"), (2, "2002", "S2"), (3, "2002", "S2"), (4, "2003", "0x2a"), (5, "2004", "S4")]]
        + [(14, "FINANCE DEALER", o, k, s) for o, k, s in [(1, "3001", "S1"), (2, "3002", "S5"), (3, None, "S6")]]
        + [(3, "EDC WALLET", o, k, s) for o, k, s in [(1, "M1", "S1"), (2, "M1", "S9"), (3, "M2", "S2"), (4, "M3", "S5")]]
    )
    headers = {
        "card_a": (fa, ["MID", "TID", "Tran Date", "Net Amount"]),
        "card_b": (fb, ["TERMINAL NUMBER", "DOMESTIC AMT", "INTNL AMT"]),
        "finance": (ff, ["Supplier ID", "Invoice Date", "Invoice Amt"]),
        "wallet": (fw, ["original_mid", "transaction_date", "amount"]),
        "ledger": (fl, ["Ledger", "Entry type long", "Source Short Name", "Balance SUM"]),
        "pos_export": (fp, ["Site Name", "MOP", "COLLECTION"]),
    }
    return {
        "card_a_settlements": [(fa, D, "M", t, d, None, None, None, None, None, None, None, a, None) for t, d, a in card_a],
        "card_b_settlements": [(fb, D, "MB", t, "28/12/2023", None, None, None, x, y, None) for t, x, y in card_b],
        "finance_invoices": [(ff, D, k, f"INV{i}", d, None, None, None, a) for i, (k, d, a) in enumerate(finance)],
        "wallet_payments": [(fw, D, m, f"T{i}", t, a, "'SUCCESS'", None, None, None) for i, (m, t, a) in enumerate(wallet)],
        "ledger_entries": [(fl, D, "Collection ledger summary", None, None, None, None, None, None),
                           (fl, D, "Ledger", "Entry type long", "Source Short Name", "Voucher No", "Voucher Date", "Narration", "Balance SUM")]
        + [(fl, D, a, b, c, f"V{i}", None, None, e) for i, (a, b, c, e) in enumerate(ledger)],
        "pos_collections": [(fp, D, "S1", "1", "Credit Card", "400.00", "1"), (fp, D, "Grand Total", None, None, "400.00", "1")],
        "pos_tenders": [
            (i, s, 1, f"B{i}", _ts(t), m, Decimal(a), _ts(t)) for i, (s, m, a, t) in enumerate(pos)
        ],
        "sites": [(c, s, f"{s} long", "STORE", "City", "State", None, None) for c, s in [(1, "S1"), (2, "S2"), (3, "S3"), (7, "S7")]],
        "master_map": [(a, b, c, d, e, None) for a, b, c, d, e in mapping],
        "landing_files": [
            (p, feed, D, os.path.basename(p), 1, _ts("2023-12-29 01:00:00"), f"c-{feed}", h) for feed, (p, h) in headers.items()
        ],
    }


def write(spark: SparkSession, folder: str) -> str:
    for name, data in rows().items():
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


REPORT = [
    ("S1", "425.50", "50.00", "100.00", "55.00", "300.00", "20.50", "475.50", "0.00"),
    ("S2", "450.00", "20.00", "200.00", "60.00", "0.00", "239.75", "499.75", "-29.75"),
    ("S3", "80.00", "0.00", "50.00", "0.00", "0.00", "0.00", "50.00", "0.00"),
    ("S4", "0.00", "0.00", "0.00", "0.00", "0.00", "0.00", "0.00", "0.00"),
    ("S7", "10.00", "0.00", "0.00", "0.00", "0.00", "0.00", "0.00", "10.00"),
]
