"""Schemas of the keyed target tables and the run ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

AUDIT = "created_at timestamp, updated_at timestamp"

TABLE_DDL: dict[str, str] = {
    "leads": f"id string, name string, email string, phone string, source string, raw string, {AUDIT}",
    "appointments": ("id string, customer_name string, customer_email string, service_name string, "
                     f"starts_at timestamp, status string, raw string, {AUDIT}"),
    "customers": f"id string, name string, email string, phone string, status string, raw string, {AUDIT}",
    "payments": ("id string, appointment_id string, amount decimal(38,9), currency string, "
                 f"status string, method string, paid_at timestamp, raw string, {AUDIT}"),
    "job_runs": ("id bigint, job_name string, status string, started_at timestamp, "
                 "finished_at timestamp, row_count bigint, error string"),
}

def column_names(ddl: str) -> list[str]:
    """Column names of a flat DDL schema, read without a session."""
    return [part.strip().split(" ")[0] for part in ddl.split(", ")]


# Business columns each load overwrites on a key match: every column but the
# key and the audit timestamps.
UPDATE_COLUMNS: dict[str, list[str]] = {
    name: [c for c in column_names(ddl) if c not in ("id", "created_at", "updated_at")]
    for name, ddl in TABLE_DDL.items() if name != "job_runs"
}


def schema(name: str) -> StructType:
    return StructType.fromDDL(TABLE_DDL[name])


def empty_frame(spark: SparkSession, struct: StructType | str) -> DataFrame:
    """An empty DataFrame of ``struct``, planned in the JVM alone: an empty
    range of one split, so no Python worker and no task per core starts."""
    if isinstance(struct, str):
        struct = StructType.fromDDL(struct)
    return spark.range(0, 0, 1, 1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in struct.fields])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return empty_frame(spark, schema(name))
