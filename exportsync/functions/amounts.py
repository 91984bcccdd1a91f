"""Amount text to numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from exportsync.functions.text import col_

AMOUNT_TYPE = "decimal(38,9)"

# Default mode: plain digits with at most one decimal point, digits after it.
_PLAIN = r"^(\d+(\.\d+)?|\.\d+)\z"
# Locale mode: optional currency symbol, optional minus, then digits either
# plain or grouped in threes by '.', which separates thousands.
_GROUPED = r"^\$?-?(\d+|\d{1,3}(\.\d{3})+)\z"


def default_amount(c: Column | str) -> Column:
    """Digits with at most one '.' as a decimal number; anything else
    (signs, symbols, commas, several dots, empty, '-') is null.  The text is
    not trimmed."""
    text = col_(c)
    return F.when(text.rlike(_PLAIN), text.try_cast(AMOUNT_TYPE))


def locale_amount(c: Column | str, symbol: str = "$", thousands: str = ".") -> Column:
    """Amount written with a currency symbol and '.' grouping thousands,
    such as ``$120.000`` or ``$-1.020``; the value is an integer."""
    text = col_(c)
    pattern = _GROUPED
    if symbol != "$" or thousands != ".":
        pattern = (r"^" + ("\\" + symbol if symbol else "") + r"?-?(\d+|\d{1,3}(\\" + thousands
                   + r"\d{3})+)\z")
    digits = F.regexp_replace(text, r"[^0-9-]", "")
    return F.when(text.rlike(pattern), digits.try_cast(AMOUNT_TYPE))
