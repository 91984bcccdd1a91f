"""Record frames of the export tables in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exportsync.operators import profiles
from exportsync.sources.exports import read_table, records_by_columns, records_by_header

ENTITY_TABLES = {
    # entity: (cells table, state table, mapper)
    "customers": ("customer_exports", "customer_state", profiles.map_customers_standard),
    "appointments": ("appointment_exports", "appointment_state", profiles.map_appointments_standard),
    "payments": ("payment_exports", "payment_state", profiles.map_payments_standard),
}


def listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_files")


def appointment_records(spark: SparkSession, folder: str,
                        hyphen_to_underscore: bool = False) -> DataFrame:
    """Appointment export rows named by their file's own header line."""
    return records_by_header(read_table(spark, folder, "appointment_exports"),
                             listing(spark, folder), hyphen_to_underscore, "appointments")


def customer_records(spark: SparkSession, folder: str, ordered: bool = False,
                     hyphen_to_underscore: bool = False) -> DataFrame:
    """Customer export rows named by the table's columns; ``ordered`` adds
    each file's path and modification time."""
    return records_by_columns(read_table(spark, folder, "customer_exports"),
                              listing(spark, folder) if ordered else None, hyphen_to_underscore, "customers")


def payment_records(spark: SparkSession, folder: str, ordered: bool = False,
                    hyphen_to_underscore: bool = False) -> DataFrame:
    """Payment export rows named by the table's columns."""
    return records_by_columns(read_table(spark, folder, "payment_exports"),
                              listing(spark, folder) if ordered else None, hyphen_to_underscore, "payments")


def mapped_exports(entity: str, cells: DataFrame, files: DataFrame) -> DataFrame:
    """Standard-mapped rows of the listed files of one entity, with their export order."""
    files = files.where(F.col("entity") == entity)
    if entity == "appointments":
        records = records_by_header(cells, files)
    else:
        records = records_by_columns(cells, files).where("path IS NOT NULL")
    return ENTITY_TABLES[entity][2](records, keep_order=True)
