"""Small helpers for frames whose columns are not known in advance."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def free_name(df: DataFrame, wanted: str) -> str:
    """`wanted`, with underscores before it until no column has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def column(df: DataFrame, name: str):
    """A column by its exact name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")
