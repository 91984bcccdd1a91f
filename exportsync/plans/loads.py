"""Loads into the keyed tables: dedupe, merge, audit and the run ledger.

Every load follows the same plan: map the export rows by a profile, drop
rows without a key, keep the last row per key in export order, merge into
the keyed table with audit timestamps, write the result as the table's next
version and record the run in the ledger.

Loads take a run time ``run_ts``.  The default is a fixed instant so that a
rerun over the same inputs writes the same table; a scheduler passes the
real start time of the run.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exportsync.functions.dates import standardize_timestamp
from exportsync.operators import profiles
from exportsync.operators.conform import conform_amount, split_rejects
from exportsync.operators.dedupe import dedupe_last_wins as last_per_key
from exportsync.operators.merge import upsert as merge_upsert
from exportsync.operators.merge import upsert_supplied_columns as merge_supplied
from exportsync.plans.inputs import appointment_records, customer_records, listing, payment_records
from exportsync.plans.ledger import Run, RunLedger
from exportsync.plans.reports import recent_rows
from exportsync.schemas import UPDATE_COLUMNS, empty_table
from exportsync.session import cut_lineage, run_folder
from exportsync.sources.exports import ORDER_COLUMNS, read_table, records_by_header
from exportsync.sources.store import TableStore

RUN_TS = datetime(2026, 3, 1, tzinfo=timezone.utc)
NEXT_RUN_TS = datetime(2026, 3, 2, tzinfo=timezone.utc)
# Files modified before this instant form the first of two overlapping exports.
SPLIT_TS = datetime(2025, 1, 1, tzinfo=timezone.utc)

APPOINTMENT_OUT = ["id", "customer_name", "customer_email", "service_name", "starts_at", "status",
                   "created_at", "updated_at"]
LAST_APPOINTMENT_OUT = ["id", "export_id", "line_no", "customer_name", "customer_email", "service_name",
                        "starts_at", "status"]
CUSTOMER_OUT = ["id", "name", "email", "phone", "status", "created_at", "updated_at"]
PAYMENT_OUT = ["id", "appointment_id", "amount", "currency", "status", "method", "paid_at",
               "created_at", "updated_at"]


def order_columns() -> list[str]:
    return list(ORDER_COLUMNS)


def _ts(run_ts: datetime) -> Column:
    return F.lit(run_ts).cast("timestamp")


def counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with an observation that counts its rows when a load reads it."""
    rows = Observation()
    return df.observe(rows, F.count(F.lit(1)).alias("rows")), rows


def load_table(store: TableStore, ledger: RunLedger, table: str, target: DataFrame,
               batch: DataFrame, run_ts: datetime, job_name: str,
               update_columns: list[str] | None = None, supplied_only: bool = False,
               input_rows: Observation | None = None, run: Run | None = None) -> DataFrame:
    """Merge ``batch`` into ``target``, write the next version of ``table``
    and record the run; returns the written table read back.

    A job that reads or parses its input eagerly opens the run itself and
    passes it as ``run``, so that a failure there is recorded too.

    Amounts given as text become decimals first.  Rows whose amount cannot
    be read go to the table ``<table>_rejects``; the others are loaded.

    Rows affected are the batch's keys, inserted or updated (changed or
    not).  They are counted by an observation while the table is written,
    so the count costs no second pass over the table.  With ``input_rows``
    (see ``counted``) the load also reports the rows it was given and the
    rows dropped before the merge.
    """
    with nullcontext(run) if run else ledger.run(job_name) as run:
        if "amount" in batch.columns and isinstance(batch.schema["amount"].dataType, T.StringType):
            accepted, rejected = split_rejects(conform_amount(batch, "amount"))
            store.write(f"{table}_rejects", rejected.drop("rejected", "amount"))
            batch = accepted.drop("rejected", "rejected_text")
        if supplied_only:
            merged = merge_supplied(target, batch, ["id"], run_ts, with_action=True)
        else:
            merged = merge_upsert(target, batch, ["id"],
                                  update_columns if update_columns is not None
                                  else UPDATE_COLUMNS[table], run_ts, with_action=True)
        affected = Observation()
        merged = merged.observe(affected, F.count_if(F.col("action") != "keep").alias("rows"))
        written = store.write(table, merged.drop("action"))
        run.row_count = int(affected.get["rows"])
        if input_rows is not None:
            ledger.report(run.run_id, table, int(input_rows.get["rows"]), run.row_count)
    return written


def _store(spark: SparkSession, name: str, root: str | None) -> tuple[TableStore, RunLedger]:
    root = root or run_folder(spark, name)
    return TableStore(spark, root), RunLedger(spark, root)


# --------------------------------------------------------------- appointments

def mapped_appointments(spark: SparkSession, folder: str, source_tz: str = "UTC") -> DataFrame:
    """Standard-profile appointment rows with their export order."""
    return profiles.map_appointments_standard(appointment_records(spark, folder), source_tz,
                                              keep_order=True)


def identified_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """The cells of each appointment row with its standard id and export order."""
    records = records_by_header(read_table(spark, folder, "appointment_exports"), listing(spark, folder),
                                keep_cells=True)
    return profiles.map_appointments_standard(records, keep_order=True, extra=["cells"]).select(
        "id", *ORDER_COLUMNS, "cells")


def last_appointments(identified: DataFrame, files: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """The last row per appointment id in export order, standard-mapped; null ids dropped.

    Rows are mapped after the choice.  Tasks sort all their rows for it, and cells take much less
    memory than mapped rows, whose JSON repeats them.
    """
    last = last_per_key(identified, keys, order_columns(), ["export_id", "line_no", "cells"]).select(
        "export_id", "line_no", "cells.*")
    return profiles.map_appointments_standard(records_by_header(last, files), keep_order=True)


def dedupe_last_wins(spark: SparkSession, folder: str,
                     columns: Sequence[str] = LAST_APPOINTMENT_OUT) -> DataFrame:
    """The last standard-mapped row per appointment id: the whole row, or some ``columns`` of it.

    Tasks sort their rows to find the last ones, and hold no other columns meanwhile.  Start times
    are parsed afterwards, for the last rows alone.
    """
    mapped = profiles.map_appointments_standard(appointment_records(spark, folder), keep_order=True,
                                                extra=[profiles.appointment_start().alias("start")])
    last = last_per_key(mapped, ["id"], order_columns(),
                        ["start" if c == "starts_at" else c for c in columns])
    return last.select(*[standardize_timestamp("start").alias(c) if c == "starts_at" else c for c in columns])


def appointment_batch(spark: SparkSession, folder: str) -> DataFrame:
    return last_appointments(identified_appointments(spark, folder), listing(spark, folder)).select(
        "id", *UPDATE_COLUMNS["appointments"])


def upsert(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS,
           root: str | None = None) -> DataFrame:
    """Merge all deduplicated appointments into the stored appointment table;
    the run's ledger row counts the rows affected and its load report the
    rows dropped before the merge."""
    store, ledger = _store(spark, "upsert", root)
    identified, given = counted(identified_appointments(spark, folder))
    batch = last_appointments(identified, listing(spark, folder)).select("id", *UPDATE_COLUMNS["appointments"])
    written = load_table(store, ledger, "appointments", read_table(spark, folder, "appointment_state"),
                         batch, run_ts, "bookings", input_rows=given)
    return written.select(*APPOINTMENT_OUT)


def audit_timestamps(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """The audit times each key gets from a load, and whether it was
    inserted, updated or kept."""
    merged = merge_upsert(read_table(spark, folder, "appointment_state"),
                          appointment_batch(spark, folder), ["id"],
                          UPDATE_COLUMNS["appointments"], run_ts, with_action=True)
    return merged.select("id", "action", "created_at", "updated_at")


def overlapping_exports_recent_bookings(spark: SparkSession, folder: str, n: int = 10,
                                        split_ts: datetime = SPLIT_TS,
                                        first_ts: datetime = RUN_TS,
                                        second_ts: datetime = NEXT_RUN_TS,
                                        root: str | None = None) -> DataFrame:
    """The most recent bookings after two overlapping exports are loaded in
    turn into an empty appointment table.

    Files modified before ``split_ts`` form the first export, the rest the
    second; each is mapped, deduplicated and merged, the first at
    ``first_ts`` and the second at ``second_ts``.
    """
    store, ledger = _store(spark, "overlapping_exports", root)
    split = F.lit(split_ts).cast("timestamp")
    export = (F.when(F.col("modified_at") < split, F.lit(1))
              .when(F.col("modified_at") >= split, F.lit(2)))
    identified = identified_appointments(spark, folder).withColumn("_export", export)
    # One scan and one shuffle dedupe both exports (the key is export and
    # id).  The result, one row per id and export, is kept in the checkpoint
    # folder, so each load reads it instead of mapping the cells again.
    last = cut_lineage(last_appointments(identified, listing(spark, folder), ["_export", "id"])
                       .withColumn("_export", export))
    table = empty_table(spark, "appointments")
    for export_no, ts in ((1, first_ts), (2, second_ts)):
        batch = last.where(F.col("_export") == export_no).select("id", *UPDATE_COLUMNS["appointments"])
        table = load_table(store, ledger, "appointments", table, batch, ts, "bookings")
    return recent_rows(table, ["id", "customer_name", "customer_email", "service_name",
                               "starts_at", "status"], n)


# ------------------------------------------------------------------ customers

def customers_sync(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS,
                   root: str | None = None) -> DataFrame:
    """Load every customer export by the standard profile into the customers
    table; repeat downloads of a file change nothing beyond the original."""
    store, ledger = _store(spark, "customers_sync", root)
    mapped, given = counted(profiles.map_customers_standard(
        customer_records(spark, folder, ordered=True), keep_order=True))
    batch = last_per_key(mapped, ["id"], order_columns()).select("id", *UPDATE_COLUMNS["customers"])
    written = load_table(store, ledger, "customers", read_table(spark, folder, "customer_state"),
                         batch, run_ts, "customers", input_rows=given)
    return written.select(*CUSTOMER_OUT)


def upsert_supplied_columns(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS,
                            root: str | None = None) -> DataFrame:
    """Load compact-profile customers, updating only the columns the batch
    supplies, so the stored status survives."""
    store, ledger = _store(spark, "upsert_supplied_columns", root)
    mapped, given = counted(profiles.map_customers_compact(
        customer_records(spark, folder, ordered=True, hyphen_to_underscore=True), keep_order=True))
    batch = last_per_key(mapped, ["id"], order_columns()).select("id", "name", "email", "phone", "raw")
    written = load_table(store, ledger, "customers", read_table(spark, folder, "customer_state"),
                         batch, run_ts, "customers", supplied_only=True, input_rows=given)
    return written.select(*CUSTOMER_OUT)


# ------------------------------------------------------------------- payments

def payments_locale_load(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS,
                         root: str | None = None) -> DataFrame:
    """Load payment exports whose amount sits in ``total_amount`` and date in
    ``appointment_date``, reading amounts like ``$120.000`` in locale mode."""
    store, ledger = _store(spark, "payments_locale_load", root)
    mapped, given = counted(profiles.map_payments_standard(
        payment_records(spark, folder, ordered=True), amount_aliases=["total_amount"],
        date_aliases=["appointment_date"], locale_amounts=True, keep_order=True))
    batch = last_per_key(mapped, ["id"], order_columns()).select("id", *UPDATE_COLUMNS["payments"])
    written = load_table(store, ledger, "payments", read_table(spark, folder, "payment_state"),
                         batch, run_ts, "payments", input_rows=given)
    return written.select(*PAYMENT_OUT)
