"""Keep the last row per key, and drop rows without a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key columns are all non-null; '' is a valid key."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def dedupe_last_wins(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     columns: Sequence[str] | None = None) -> DataFrame:
    """The whole last row per key, by the ``order`` columns (later is last).

    With ``columns``, only these are returned beside the keys.  Tasks sort their rows here, so
    columns that are not needed should be left out here and not from the result.

    Rows with a null key are dropped.  This is a grouped ``max_by``, so each
    map task first reduces its own rows to one per key before the shuffle:
    a key that holds a large share of all rows costs no more than any other.
    The ``order`` columns must tell the rows of a key apart, but for copies of
    one row; only they are compared.
    """
    keys = list(keys)
    payload = [c for c in (df.columns if columns is None else columns) if c not in keys]
    rank = F.struct(*[F.col(c) for c in order])
    last = (drop_null_keys(df, keys)
            .groupBy(*keys)
            .agg(F.max_by(F.struct(*[F.col(c) for c in payload]), rank).alias("_last")))
    return last.select(*keys, *[F.col("_last")[c].alias(c) for c in payload])
