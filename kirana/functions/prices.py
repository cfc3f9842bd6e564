"""Currency text to numbers, as one native expression per row.

The catalogue stores prices as text such as ``"₹1,250.00"`` or `` ₹ 80 ``.  A price is read by
removing the rupee sign, thousands separators and double quotes, trimming Unicode white space, and
accepting only a plain decimal number (optionally with an exponent).  Anything else reads as 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from price text before it is read: rupee sign, comma, double quote.
CURRENCY_NOISE = '₹,"'

# Unicode white space at either end of the text ((?U) makes \s Unicode-aware, so it covers the
# no-break space too).
EDGE_SPACE = r"(?U)^\s+|\s+$"

# A plain decimal number: [+-]digits[.digits] or [+-].digits, optionally followed by e[+-]digits.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_currency(c: str | Column, noise: str = CURRENCY_NOISE) -> Column:
    """Text with every noise character removed and white space trimmed at both ends."""
    text = F.translate(_col(c).cast("string"), noise, "")
    return F.regexp_replace(text, EDGE_SPACE, "")


def to_number(text: str | Column, default: float = 0.0) -> Column:
    """Text as a double when it is a plain decimal number, otherwise ``default``."""
    t = _col(text)
    return (F.when(t.rlike(NUMBER_TEXT), t.cast("double"))
            .otherwise(F.lit(default).cast("double")))


def parse_price(c: str | Column, default: float = 0.0) -> Column:
    """Currency text to a double price; NULL or unreadable text gives ``default``."""
    return F.coalesce(to_number(strip_currency(c), default), F.lit(default).cast("double"))
