"""Lead sheet jobs: naming, ids, completeness and the leads load."""

from __future__ import annotations

from collections.abc import Sequence

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exportsync.functions.text import is_empty, strip
from exportsync.operators.dedupe import dedupe_last_wins
from exportsync.plans.loads import RUN_TS, _store, load_table
from exportsync.schemas import empty_table
from exportsync.sources import sheets
from exportsync.sources.exports import read_table


def _grid(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sheet_cells")


def sheet_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet data rows as (column, value) pairs named by the sheet's header."""
    return sheets.sheet_header_rows(_grid(spark, folder))


def alias_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Lead fields of headed sheets, filled from alias columns."""
    values = sheets.alias_values()
    return sheets.headed_records(_grid(spark, folder)).select(
        "sheet_id", "row_no", *[values[f].alias(f) for f in sheets.LEAD_FIELDS])


def positional_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Lead fields of headerless sheets by 1-based cell position."""
    values = sheets.positional_values()
    cols = [values.get(f, F.lit(None).cast("string")).alias(f) for f in sheets.LEAD_FIELDS]
    return sheets.headerless_rows(_grid(spark, folder)).select("sheet_id", "row_no", *cols)


def lead_ids(spark: SparkSession, folder: str,
             id_fields: Sequence[str] = sheets.DEFAULT_ID_FIELDS,
             email_as_id: bool = False) -> DataFrame:
    """The id of every lead record: its own when non-empty, else a SHA-1 over
    ``id_fields``, else (with ``email_as_id``) a non-empty email."""
    recs = sheets.with_lead_id(sheets.lead_records(_grid(spark, folder)), id_fields, email_as_id)
    return recs.select("sheet_id", "row_no", "id")


def map_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Lead rows of every sheet, headed or headerless."""
    return sheets.map_leads(_grid(spark, folder))


def lead_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per sheet: rows fetched, with an id, with an email, and ready to load."""
    leads = sheets.map_leads(_grid(spark, folder), keep_cells=True)
    has_id = ~is_empty(F.col("id"))
    return leads.groupBy("sheet_id").agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(has_id).alias("with_id"),
        F.count_if(~is_empty(F.col("email"))).alias("with_email"),
        F.count_if(has_id & ~F.col("all_empty")).alias("ready"))


def ready_leads(grid: DataFrame) -> DataFrame:
    """Leads worth loading: not all-empty, with a non-empty id, last row per
    id by (sheet_id, row_no)."""
    leads = sheets.map_leads(grid, keep_cells=True)
    leads = leads.where(~F.col("all_empty") & ~is_empty(F.col("id"))).drop("all_empty")
    return dedupe_last_wins(leads, ["id"], ["sheet_id", "row_no"])


def leads_sync(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS,
               root: str | None = None) -> DataFrame:
    """Load every lead sheet, headed or not, into an empty leads table."""
    store, ledger = _store(spark, "leads_sync", root)
    batch = ready_leads(_grid(spark, folder)).select("id", "name", "email", "phone", "source", "raw")
    written = load_table(store, ledger, "leads", empty_table(spark, "leads"), batch, run_ts, "sheets")
    return written.select("id", "name", "email", "phone", "source", "created_at", "updated_at")


def lead_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each lead became a customer: bookings under its email, the first start, money charged.

    Payments are summed per booking and bookings per email before leads are joined, so an email
    that very many bookings share is one row there.
    """
    def email(column: str) -> Column:
        return F.nullif(F.lower(strip(column)), F.lit(""))

    money = F.sum(F.when(F.col("currency") == "CLP", F.col("amount")))
    paid = read_table(spark, folder, "payment_state").where("appointment_id IS NOT NULL").groupBy(
        F.col("appointment_id").alias("id")).agg(F.count("*").alias("payments"), money.alias("amount_clp"))
    booked = read_table(spark, folder, "appointment_state").select(
        "id", email("customer_email").alias("_email"), "starts_at").where("_email IS NOT NULL").join(
        paid, "id", "left").groupBy("_email").agg(
        F.count("*").alias("bookings"), F.min("starts_at").alias("first_starts_at"),
        F.sum("payments").alias("payments"), F.sum("amount_clp").alias("amount_clp"))
    return leads_sync(spark, folder).select("id", "email", email("email").alias("_email")).join(
        booked, "_email", "left").select(
        "id", "email", F.coalesce("bookings", F.lit(0)).alias("bookings"), "first_starts_at",
        F.coalesce("payments", F.lit(0)).alias("payments"),
        F.coalesce("amount_clp", F.lit(0)).cast("decimal(38,9)").alias("amount_clp"))
