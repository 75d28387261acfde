"""Reference SQL (DuckDB dialect) stating what each query returns, used by the tests.

Each ``<query>.sql`` file reads the landed tables registered as views under
their own names. ``{ledger_header}`` stands for the condition that a ledger row is its file's header, and
``{feed_totals}`` in a file is replaced by the shared
per-feed store-total definitions in ``_feed_totals.sql``, over the business
dates named by a first line ``-- range: <start> <end>`` (default 2023-12-28).
"""

from __future__ import annotations

import datetime as dt
from importlib import resources

#: A ledger file's header line: each cell it has holds its own column's name.
LEDGER_HEADER = """(COALESCE(ledger, entry_type_long, source_short_name, voucher_no, voucher_date, narration, balance_sum) IS NOT NULL
    AND COALESCE(ledger = 'Ledger', true) AND COALESCE(entry_type_long = 'Entry type long', true)
    AND COALESCE(source_short_name = 'Source Short Name', true) AND COALESCE(voucher_no = 'Voucher No', true)
    AND COALESCE(voucher_date = 'Voucher Date', true) AND COALESCE(narration = 'Narration', true)
    AND COALESCE(balance_sum = 'Balance SUM', true))"""

DEFAULT_RANGE = {"start": "2023-12-28", "end": "2023-12-28"}


def names() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def load(name: str, start: dt.date | str | None = None, end: dt.date | str | None = None) -> str:
    """The SQL of ``name``; day-range queries use ``start``..``end`` (default 2023-12-28)."""
    return render(resources.files(__package__).joinpath(f"{name}.sql").read_text(), start, end)


def render(text: str, start: dt.date | str | None = None, end: dt.date | str | None = None) -> str:
    """Fill in the shared feed totals and the date range of a reference query's text."""
    rng = dict(DEFAULT_RANGE)
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- range:"):
        rng["start"], rng["end"] = first.split(":", 1)[1].split()
    if start is not None:
        rng["start"] = str(start)
        rng["end"] = str(end if end is not None else start)
    shared = resources.files(__package__).joinpath("_feed_totals.sql").read_text()
    shared = "\n".join(l for l in shared.splitlines() if not l.startswith("--"))
    shared = shared.replace("{start}", rng["start"]).replace("{end}", rng["end"])
    text = text.replace("{ledger_header}", LEDGER_HEADER)
    return text.replace("{feed_totals}", shared).replace("{start}", rng["start"]).replace("{end}", rng["end"])
