"""What landed files look like: the names of their columns, and their paths.

Only empty fields read as NULL. Texts such as ``n/a`` or ``-`` stay text: the
feed jobs decide how each field reads, and the diagnostics report them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File header text → table column, per feed, in table column order.
HEADER_NAMES: dict[str, dict[str, str]] = {
    "card_a": {
        "MID": "mid", "TID": "tid", "Tran Date": "tran_date", "Card No": "card_no", "Card Type": "card_type",
        "Approval Code": "approval_code", "RRN": "rrn", "Gross Amount": "gross_amount", "MDR": "mdr", "GST": "gst",
        "Net Amount": "net_amount", "Payable Amount": "payable_amount",
    },
    "card_b": {
        "MERCHANT ID": "merchant_id", "TERMINAL NUMBER": "terminal_number", "TRAN DATE": "tran_date",
        "SETTLE DATE": "settle_date", "CARD NUMBER": "card_number", "APPROVAL CODE": "approval_code",
        "DOMESTIC AMT": "domestic_amt", "INTNL AMT": "intnl_amt", "MDR AMT": "mdr_amt",
    },
    "finance": {
        "Supplier ID": "supplier_id", "Invoice No": "invoice_no", "Invoice Date": "invoice_date",
        "Loan Ref": "loan_ref", "Product": "product", "Tenure": "tenure", "Invoice Amt": "invoice_amt",
    },
    "wallet": {
        "original_mid": "original_mid", "txn_id": "txn_id", "transaction_date": "transaction_date",
        "amount": "amount", "status": "status", "pay_mode": "pay_mode", "device_sn": "device_sn", "remarks": "remarks",
    },
    "ledger": {
        "Ledger": "ledger", "Entry type long": "entry_type_long", "Source Short Name": "source_short_name",
        "Voucher No": "voucher_no", "Voucher Date": "voucher_date", "Narration": "narration",
        "Balance SUM": "balance_sum",
    },
    "pos_export": {
        "Site Name": "site_name", "Till": "till", "MOP": "mop", "COLLECTION": "collection", "Bills": "bills",
    },
}

LATIN_1 = "ISO-8859-1"


def landing_date(path: Column) -> Column:
    """The business date of the landing folder a path lies in (``.../2023-12-28/file``)."""
    return F.to_date(F.nullif(F.regexp_extract(path, r"/(\d{4}-\d{2}-\d{2})/[^/]*$", 1), F.lit("")))


def relative_path(path: Column, root: str | None) -> Column:
    """``path`` without the ``root`` prefix (and a leading ``file:`` scheme), when it starts with it."""
    if not root:
        return path
    prefix = root.rstrip("/") + "/"
    bare = F.regexp_replace(path, r"^file:(//)?", "")
    bare_root = prefix.removeprefix("file:").removeprefix("//")
    return F.when(bare.startswith(bare_root), F.substring(bare, F.lit(len(bare_root) + 1), F.length(bare))).otherwise(path)


def source_path() -> Column:
    """The path of the file a row was read from, as plain text.

    ``_metadata.file_path`` is a percent-encoded URI (a space reads ``%20``);
    decoding it gives the name the file landed under. A literal ``+`` is kept
    as a plus rather than decoded as a space.
    """
    return F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
