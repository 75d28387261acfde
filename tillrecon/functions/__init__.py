"""Column expressions: text, money, dates and report arithmetic. All run in the JVM."""

from tillrecon.functions.amounts import (
    MONEY,
    add_amounts,
    coerce_amount,
    comma_tolerant_amount,
    extract_decimal_sum,
    fill_zero,
    is_blank,
    money,
    parse_amount_strict,
    row_sum,
    signed_amount,
    zero,
)
from tillrecon.functions.dates import (
    as_date,
    day_after_start,
    day_start,
    parse_date,
    parse_iso_timestamp,
    parse_timestamp,
    truncate_to_date,
)
from tillrecon.functions.report import difference, variance_direction
from tillrecon.functions.text import canonical_name, key_to_string, strip_apostrophes

__all__ = [
    "MONEY", "add_amounts", "as_date", "canonical_name", "coerce_amount", "comma_tolerant_amount",
    "day_after_start", "day_start", "difference", "extract_decimal_sum", "fill_zero", "is_blank",
    "key_to_string", "money", "parse_amount_strict", "parse_date",
    "parse_iso_timestamp", "parse_timestamp", "row_sum", "signed_amount", "strip_apostrophes",
    "truncate_to_date", "variance_direction", "zero",
]
