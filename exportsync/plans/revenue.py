"""Revenue reports over the payment exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exportsync.functions.amounts import AMOUNT_TYPE, locale_amount
from exportsync.functions.dates import standardize_timestamp, utc_date
from exportsync.operators.dedupe import dedupe_last_wins
from exportsync.operators.profiles import field, map_payments_fuzzy
from exportsync.plans.inputs import payment_records
from exportsync.sources.exports import ORDER_COLUMNS

AMOUNTS = {"charged": "total_amount", "paid": "paid_amount", "due": "due_amount"}


def revenue_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """What customers were charged, have paid and still owe, per month and service.

    Exports repeat a payment each time its state changes, so only its last
    row counts.  Amounts that cannot be read add nothing; ``unreadable``
    counts the payments that have one.  Payments without a readable date or
    without a service form groups of their own.
    """
    records = payment_records(spark, folder, ordered=True)
    # The mapper gives the id; the report's own fields ride along as cells.
    ids = map_payments_fuzzy(records, keep_order=True, extra=[
        field(c).alias(f"_{c}") for c in ("appointment_date", "service", *AMOUNTS.values())])
    last = dedupe_last_wins(
        ids.select("id", *ORDER_COLUMNS,
                   F.trunc(utc_date(standardize_timestamp("_appointment_date")), "month").alias("month"),
                   F.nullif(F.col("_service"), F.lit("")).alias("service"),
                   *[locale_amount(f"_{c}").alias(name) for name, c in AMOUNTS.items()]),
        ["id"], ORDER_COLUMNS)
    unreadable = F.col("charged").isNull() | F.col("paid").isNull() | F.col("due").isNull()
    return last.groupBy("month", "service").agg(
        F.count(F.lit(1)).alias("payments"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast(AMOUNT_TYPE).alias(name) for name in AMOUNTS],
        F.count_if(unreadable).alias("unreadable"))
