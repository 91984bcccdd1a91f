"""Stable ids derived from row content."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from exportsync.functions.text import col_, strip


def sha1_hex(parts: Iterable[Column], sep: str = "|", digits: int = 40,
             null_as: str = "") -> Column:
    """Lower-case hex SHA-1 of the UTF-8 text ``parts`` joined by ``sep``;
    the first ``digits`` characters.  A null part is written as ``null_as``."""
    text = F.concat_ws(sep, *[F.coalesce(col_(p), F.lit(null_as)) for p in parts])
    digest = F.sha1(text)
    return digest if digits >= 40 else F.substring(digest, 1, digits)


def natural_key(parts: Iterable[Column], digits: int = 16) -> Column:
    """The 16-digit id of a row: SHA-1 over its parts joined by one pipe."""
    return sha1_hex(parts, "|", digits)


def row_fingerprint(fields: Column | str) -> Column:
    """SHA-1 over every ``key=value`` pair of a map sorted by key, values
    stripped, null written as 'None', joined by '|'.  Independent of column
    order, since it sorts by key rather than by the pair text."""
    pairs = F.transform(
        F.array_sort(F.map_entries(col_(fields))),
        lambda e: F.concat(e["key"], F.lit("="), F.coalesce(strip(e["value"]), F.lit("None"))))
    return F.sha1(F.array_join(pairs, "|"))
