"""Text expressions: stripping, header names and alias chains."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() treats as white space: tab, line feed,
# vertical tab, form feed, carriage return, the four information separators,
# space, next line, no-break space, ogham space mark, en quad to hair space,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.
WHITESPACE_CLASS = ("[\\t\\n\\x0b\\x0c\\r\\x1c\\x1d\\x1e\\x1f \\x85\\xa0\\u1680"
                    "\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]")

BOM = "﻿"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove surrounding white space, as Python's ``str.strip``."""
    return F.regexp_replace(col_(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def collapse_ws(c: Column | str) -> Column:
    """Strip, then turn each inner run of white space into one space."""
    return F.regexp_replace(strip(c), f"{WHITESPACE_CLASS}+", " ")


def remove_bom(c: Column | str) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(col_(c), f"^{BOM}", "")


def normalize_name(c: Column | str, hyphen_to_underscore: bool = False) -> Column:
    """Column name from header text: strip, lower-case, each space to '_'.

    Accents and dots stay.  The compact profile also turns '-' into '_'.
    """
    out = F.replace(F.lower(strip(c)), F.lit(" "), F.lit("_"))
    if hyphen_to_underscore:
        out = F.replace(out, F.lit("-"), F.lit("_"))
    return out


def nonempty(c: Column) -> Column:
    """The value, or null when it is null or ''.  ' ', '-' and '0' are values."""
    return F.nullif(c, F.lit(""))


def first_nonempty(values: Iterable[Column], default: Column | None = None) -> Column:
    """First value that is neither null nor '', else ``default`` (or null)."""
    parts = [nonempty(v) for v in values]
    if default is not None:
        parts.append(default)
    if len(parts) == 1:
        return parts[0]
    return F.coalesce(*parts)


def is_empty(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))
