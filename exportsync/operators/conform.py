"""Coerce mapped text to the target column types, splitting off rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exportsync.functions.amounts import AMOUNT_TYPE
from exportsync.functions.dates import iso_timestamp, standardize_timestamp
from exportsync.functions.text import strip


def conform_timestamp(df: DataFrame, column: str, source_tz: str = "UTC") -> DataFrame:
    """Turn text ``column`` into a timestamp and add ``rejected``.

    The accepted date formats are tried first, then ISO 8601.  Null, '' and
    '-' mean no value: the result is null and the row is accepted.  Any other
    text that neither parses is rejected (its value is null).
    """
    text = F.col(column)
    parsed = F.coalesce(standardize_timestamp(text, source_tz), iso_timestamp(text))
    blank = text.isNull() | strip(text).isin("", "-")
    return (df.withColumn("_parsed", parsed)
            .withColumn("rejected", ~blank & F.col("_parsed").isNull())
            .withColumn(column, F.col("_parsed"))
            .drop("_parsed"))


def conform_amount(df: DataFrame, column: str) -> DataFrame:
    """Turn text ``column`` into a decimal amount and add ``rejected``.

    Null, '' and '-' mean no amount: the result is null and the row is
    accepted.  Any other text that is no number is rejected and kept in
    ``rejected_text``.  Numeric columns are left as they are.
    """
    if not isinstance(df.schema[column].dataType, T.StringType):
        return df.withColumns({"rejected": F.lit(False), "rejected_text": F.lit(None).cast("string")})
    text = F.col(column)
    amount = F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), text.try_cast(AMOUNT_TYPE))
    bad = text.isNotNull() & ~text.isin("", "-") & amount.isNull()
    return df.withColumns({"rejected": bad, "rejected_text": F.when(bad, text), column: amount})


def split_rejects(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) halves of a conformed frame."""
    return df.where(~F.col("rejected")), df.where(F.col("rejected"))
