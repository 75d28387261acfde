"""Money parsing and arithmetic.

All money is ``DECIMAL(18,2)``: exact, so a balanced store compares equal to
zero without floating-point noise. Casting text to that type rounds half up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Accumulator for sums of text fragments: wide enough for any day of a store,
# fine enough that fragments with more than two decimals are not rounded early.
_WIDE = "decimal(30,8)"

# A whole field that is one plain number: optional sign, digits, optional
# decimals, optional exponent.
PLAIN_NUMBER = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# The fragments the wallet provider's amount reading adds up: digits, a dot,
# digits. The sign and thousands separators are not part of a fragment.
DECIMAL_FRAGMENT = r"\d+\.\d+"


def money(c: Column | str) -> Column:
    return _col(c).cast(MONEY)


def zero() -> Column:
    return F.lit(0).cast(MONEY)


def is_blank(c: Column | str) -> Column:
    """NULL, empty or only white space."""
    col = _col(c)
    return col.isNull() | (F.trim(col) == "")


def parse_amount_strict(c: Column | str, what: str = "amount") -> Column:
    """Text to money; blank gives NULL and any other non-number fails the job.

    Used for amounts the books are built on (settlement net amounts, invoice
    amounts, ledger balances), where silently reading junk as zero would hide
    money.
    """
    col = _col(c)
    parsed = col.try_cast(MONEY)
    return F.when(is_blank(col), F.lit(None).cast(MONEY)).otherwise(
        F.when(
            parsed.isNull(),
            F.raise_error(F.concat(F.lit(f"unreadable {what}: "), col)),
        ).otherwise(parsed)
    )


def coerce_amount(c: Column | str) -> Column:
    """Text to money when the whole text is a plain number, else NULL.

    ``n/a``, ``-``, spaces and ``1,234.50`` all give NULL, as the acquirer B
    reading requires; ``1e3`` gives 1000.00.
    """
    col = _col(c)
    return F.when(col.rlike(PLAIN_NUMBER), col.try_cast(MONEY))


def signed_amount(c: Column | str) -> Column:
    """One signed number after removing apostrophes and thousands commas; else NULL."""
    cleaned = F.regexp_replace(F.translate(_col(c), "'", ""), ",", "")
    return F.when(cleaned.rlike(PLAIN_NUMBER), cleaned.try_cast(MONEY))


def comma_tolerant_amount(c: Column | str) -> Column:
    """The number left after removing commas and outer spaces, else NULL."""
    cleaned = F.regexp_replace(F.regexp_replace(_col(c), ",", ""), r"^\s+|\s+$", "")
    return F.when(cleaned.rlike(PLAIN_NUMBER), cleaned.try_cast(MONEY))


def extract_decimal_sum(c: Column | str) -> Column:
    """Sum of every ``digits.digits`` fragment in the text, unsigned; NULL gives 0.

    ``20.50`` → 20.50, ``100`` → 0, ``-5.25`` → 5.25, ``1,234.50`` → 234.50,
    ``1.5 2.25`` → 3.75, ``1.2.3`` → 1.20. This is how the wallet provider's
    amounts are read for the report. It stays a JVM higher-order function.
    """
    fragments = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(DECIMAL_FRAGMENT), 0)
    total = F.aggregate(
        fragments,
        F.lit(0).cast(_WIDE),
        lambda acc, x: (acc + x.cast(_WIDE)).cast(_WIDE),
    )
    return total.cast(MONEY)


def fill_zero(c: Column | str) -> Column:
    return F.coalesce(_col(c), zero())


def add_amounts(*cols: Column | str) -> Column:
    """Sum of the amounts with each NULL counted as 0; never NULL."""
    return reduce(lambda a, b: (a + b).cast(MONEY), [fill_zero(c) for c in cols])


row_sum = add_amounts


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
