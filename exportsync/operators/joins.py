"""Joins on keys: reading the rows of chosen keys, and joining rows to their groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exportsync.session import cut_lineage

FREQUENT = 10_000


def rows_with_keys(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is one of the values in ``keys``.

    The lowest and highest key are pushed into the scan of ``df``, so row
    groups outside their range are skipped, and a semi-join keeps the rows
    of the keys.  Loads mostly read the newest files, whose ids lie together.
    """
    keys = keys.select(column).where(F.col(column).isNotNull()).distinct()
    low, high = keys.agg(F.min(column), F.max(column)).first()
    if low is None:
        return df.limit(0)
    return df.where(F.col(column).between(low, high)).join(keys, column, "left_semi").select(*df.columns)


def joined_to_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of their group, for rows that have one.

    ``groups`` has one row per key with the number ``n`` of its rows.  Keys
    with over 1 / FREQUENT of these rows are at most FREQUENT, so they are
    broadcast and the rows of a common key stay spread over the tasks.
    """
    groups = cut_lineage(groups)
    total = groups.agg(F.sum("n")).first()[0] or 0
    frequent = F.broadcast(groups.where(F.col("n") * FREQUENT > total))
    return rows.join(frequent, key).unionByName(
        rows.join(frequent.select(key), key, "left_anti").join(groups, key))
