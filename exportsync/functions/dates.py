"""Timestamp parsing for the mixed date text found in exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from exportsync.functions.text import collapse_ws, col_

# The accepted formats, tried in this order, as Spark datetime patterns with
# the whole-text shape each must have: day, month, hour, minute and second
# take one or two digits and the year exactly four.  The shapes are
# disjoint, so at most one format applies to a text.
DATE_FORMATS: list[tuple[str, str]] = [
    ("d/M/yyyy H:m", r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}$"),
    ("d-M-yyyy H:m", r"^\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}$"),
    ("yyyy-M-d H:m:s", r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$"),
    ("yyyy-M-d H:m", r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}$"),
    ("yyyy-M-d", r"^\d{4}-\d{1,2}-\d{1,2}$"),
    ("d/M/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$"),
    ("d-M-yyyy", r"^\d{1,2}-\d{1,2}-\d{4}$"),
]

_ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$"
_ISO_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]XXX"


def standardize_timestamp(c: Column | str, source_tz: str = "UTC") -> Column:
    """Parse date text by the accepted formats; null when none matches.

    The text is stripped and inner white space collapsed first.  Parsing is
    strict: an impossible date (31/02) or time (24:00) gives null.  Text
    carries no zone and is read in ``source_tz``, whatever the session zone.
    """
    text = collapse_ws(col_(c))
    zoned = F.concat(text, F.lit(f" {source_tz}"))
    out = None
    for pattern, shape in DATE_FORMATS:
        parsed = F.try_to_timestamp(zoned, F.lit(f"{pattern} VV"))
        out = F.when(text.rlike(shape), parsed) if out is None else out.when(text.rlike(shape), parsed)
    return out


def iso_timestamp(c: Column | str) -> Column:
    """Parse ISO 8601 text such as 2024-08-31T13:00:00+02:00 into an instant.

    Seconds and a fraction are optional; a 'Z' or an offset sets the zone and
    text without one is read as UTC.
    """
    text = collapse_ws(col_(c))
    with_zone = F.when(text.rlike(r"(Z|[+-]\d{2}:?\d{2})$"), text).otherwise(F.concat(text, F.lit("Z")))
    colon_offset = F.regexp_replace(with_zone, r"([+-]\d{2})(\d{2})$", "$1:$2")
    return F.when(text.rlike(_ISO_SHAPE), F.try_to_timestamp(colon_offset, F.lit(_ISO_PATTERN)))


def utc_date(c: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col_(c)) / F.lit(86_400_000_000)).cast("int"))
