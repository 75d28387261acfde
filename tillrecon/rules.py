"""Business rules of the reconciliation, stated once.

These are the values the daily job is defined by: which tenders and ledger
lines count as card revenue, which workbook sheet maps which provider's ids,
which file endings and header columns each feed's file must have.
"""

from __future__ import annotations

BOOK_FEEDS = ("pos", "ledger")
RECEIVED_FEEDS = ("card_a", "card_b", "finance", "wallet")
REPORT_FEEDS = BOOK_FEEDS + RECEIVED_FEEDS

# Till tenders booked as card or wallet-terminal revenue, matched exactly.
COUNTED_TENDERS = ("Credit Card", "Paytm_EDC_1")

# The finance ledger lines that hold card receivables journalled from the tills.
COUNTED_LEDGER = "Credit Card Receivable"
COUNTED_ENTRY_TYPE = "POS Journal"

# Master workbook sheet (zero-based position) that maps each provider's ids to stores.
MAPPING_SHEETS = {"card_a": 11, "card_b": 4, "finance": 14, "wallet": 3}

# Placeholder store text in the acquirer B sheet (a spreadsheet error code); never a store.
EXCLUDED_STORES = {"card_b": ("0x2a",)}

# Allowed file-name endings per landed feed, compared case-sensitively.
ALLOWED_EXTENSIONS = {
    "card_a": (".csv",),
    "card_b": (".xlsb",),
    "finance": (".xlsx", ".xlsb", ".xls"),
    "wallet": (".csv",),
    "ledger": (".csv",),
    "pos_export": (".xlsx", ".xlsb", ".xls"),
    "master": (".xlsb",),
}

# Header columns each feed job reads, in this order, matched exactly.
REQUIRED_HEADERS = {
    "card_a": ("TID", "Tran Date", "Net Amount"),
    "card_b": ("TERMINAL NUMBER", "DOMESTIC AMT", "INTNL AMT"),
    "finance": ("Supplier ID", "Invoice Date", "Invoice Amt"),
    "wallet": ("original_mid", "transaction_date", "amount"),
    "ledger": ("Ledger", "Entry type long", "Source Short Name", "Balance SUM"),
    "pos_export": ("Site Name", "MOP", "COLLECTION"),
}

# The POS collection export's closing row.
GRAND_TOTAL = "Grand Total"
