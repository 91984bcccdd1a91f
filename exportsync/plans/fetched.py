"""Jobs over fetched HTTP bodies and admin pages, and the booking sync.

The booking sync takes appointments from whichever source of a site has
data, in priority order: CSV exports first, then the JSON API.  CSV records
are named by their body's header and mapped by the standard profile; JSON
items are mapped by field name, get natural ids where theirs are missing,
and have their start time conformed, rejects set aside.  The union is
deduplicated last-row-wins and merged into the appointments table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exportsync.functions.urls import site
from exportsync.operators import profiles
from exportsync.operators.conform import conform_timestamp
from exportsync.operators.dedupe import dedupe_last_wins
from exportsync.plans.loads import APPOINTMENT_OUT, RUN_TS, _store, load_table
from exportsync.schemas import UPDATE_COLUMNS
from exportsync.sources import bodies as B
from exportsync.session import cut_lineage
from exportsync.sources.exports import read_table
from exportsync.sources.links import export_links

SOURCE_PRIORITY = ("csv", "json")


def _bodies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "http_bodies")


def csv_payload_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered rows of cells of every CSV body."""
    return B.csv_payload_rows(_bodies(spark, folder))


def json_envelope_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Items of every JSON body, bare arrays and ``data`` envelopes alike."""
    return B.json_envelope_rows(_bodies(spark, folder))


def drop_keyless_rows(spark: SparkSession, folder: str) -> DataFrame:
    """JSON items that carry an id (empty text and 0 included)."""
    return B.keyed_items(_bodies(spark, folder)).select("body_id", "item_no", "id")


def canonical_json_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every member of every JSON item as canonical text."""
    return B.canonical_json_values(_bodies(spark, folder))


def map_appointments_api(spark: SparkSession, folder: str) -> DataFrame:
    """Appointments of the JSON API mapped by field name."""
    return B.map_appointments_api(_bodies(spark, folder)).select(
        "body_id", "item_no", "id", *B.APPOINTMENT_MEMBERS, "raw")


def backfill_ids(spark: SparkSession, folder: str) -> DataFrame:
    """JSON appointment ids, with missing ones derived from mapped fields."""
    return B.backfill_ids(B.map_appointments_api(_bodies(spark, folder))).select(
        "body_id", "item_no", "id", "filled")


def export_link_extract(spark: SparkSession, folder: str, page: str = "agenda") -> DataFrame:
    """Each module's export link in each admin page."""
    return export_links(read_table(spark, folder, "admin_pages"), page=page)


# ------------------------------------------------------------ source choice

def source_candidates(bodies: DataFrame) -> DataFrame:
    """Every candidate appointment row of every source, parsed once:
    ``(site, source, priority, body_id, row_no, fetched_at, names, fields,
    item)``.  CSV rows are the data records of CSV bodies, named by their
    body's header (``names``, ``fields``); JSON rows are the items of JSON
    bodies (``item``, a variant)."""
    csv = (B.csv_named_rows(bodies, carry=["url", "fetched_at"])
           .withColumn("source", F.lit("csv")))
    js = (B.json_items(bodies).withColumnRenamed("item_no", "row_no")
          .withColumn("source", F.lit("json")))
    rows = csv.unionByName(js, allowMissingColumns=True)
    priority = F.array_position(F.array(*[F.lit(s) for s in SOURCE_PRIORITY]), F.col("source"))
    return rows.select(site(F.col("url")).alias("site"), "source",
                       priority.cast("int").alias("priority"), "body_id", "row_no", "fetched_at",
                       "names", "fields", "item")


def chosen_sources(rows: DataFrame, explicit: str | None = None) -> DataFrame:
    """``(site, source)`` chosen per site: the first source in priority order
    with at least one row; with ``explicit`` only that source is used."""
    if explicit:
        rows = rows.where(F.col("source") == explicit)
    return rows.groupBy("site").agg(F.min_by("source", "priority").alias("source"))


def pick_sources(rows: DataFrame, explicit: str | None = None) -> DataFrame:
    """The rows of each site's chosen source.  The choice has one row per
    site and is broadcast when small."""
    choice = chosen_sources(rows, explicit)
    return rows.join(choice, ["site", "source"], "left_semi")


def source_fallback(spark: SparkSession, folder: str, explicit: str | None = None) -> DataFrame:
    """Per site, the rows of the first source that yields any.

    The bodies are parsed once into a checkpoint; the per-site choice and
    the rows it keeps are both read from there."""
    rows = cut_lineage(source_candidates(_bodies(spark, folder))
                       .select("site", "source", "priority", "body_id", "row_no"))
    return pick_sources(rows, explicit).select("site", "source", "body_id", "row_no")


# ------------------------------------------------------------ booking sync

BATCH_COLUMNS = ["body_id", "row_no", "fetched_at", "id", *B.APPOINTMENT_MEMBERS, "raw"]


def booking_batch(candidates: DataFrame, explicit: str | None = None, source_tz: str = "UTC",
                  rejects: list[DataFrame] | None = None) -> DataFrame:
    """Appointment rows of the chosen sources, mapped and with ids, ready to
    deduplicate: body_id, row_no, fetched_at, id, business columns, raw.

    ``candidates`` are the rows of ``source_candidates``.  CSV rows are
    mapped by the standard profile; JSON items by member name, with natural
    ids where theirs are missing and the start conformed, rejects (appended
    to ``rejects``) set aside.
    """
    chosen = pick_sources(candidates, explicit)
    csv = (chosen.where(F.col("source") == "csv")
           .select(F.col("body_id").alias("export_id"), F.col("row_no").alias("line_no"),
                   "fetched_at", "names", "fields"))
    csv_mapped = (profiles.map_appointments_standard(csv, source_tz, extra=["fetched_at"])
                  .withColumnRenamed("export_id", "body_id").withColumnRenamed("line_no", "row_no"))

    items = (chosen.where(F.col("source") == "json")
             .select("body_id", F.col("row_no").alias("item_no"), "fetched_at",
                     F.lit(None).cast("string").alias("url"), "item"))
    conformed = conform_timestamp(B.backfill_ids(B.map_items(items)), "starts_at", source_tz)
    if rejects is not None:
        rejects.append(conformed.where(F.col("rejected")).drop("_item"))
    json_mapped = (conformed.where(~F.col("rejected"))
                   .select("body_id", F.col("item_no").alias("row_no"), "fetched_at", "id",
                           *B.APPOINTMENT_MEMBERS, "raw"))
    return csv_mapped.select(*BATCH_COLUMNS).unionByName(json_mapped.select(*BATCH_COLUMNS))


def booking_sync(spark: SparkSession, folder: str, explicit: str | None = None,
                 run_ts: datetime = RUN_TS, source_tz: str = "UTC",
                 root: str | None = None) -> DataFrame:
    """Load fetched booking data into the appointments table and log the run.

    The bodies are parsed once into a checkpoint in the shared folder, so
    the source choice, the rejects, the dedupe and the merge all read parsed
    rows and a lost executor recomputes from there.  Rejected JSON rows are
    written to ``appointment_rejects``.  When no source has rows the table
    is left as it is.
    """
    store, ledger = _store(spark, "booking_sync", root)
    with ledger.run("bookings") as run:
        candidates = cut_lineage(source_candidates(_bodies(spark, folder)))
        rejects: list[DataFrame] = []
        batch = booking_batch(candidates, explicit, source_tz, rejects)
        store.write("appointment_rejects", rejects[0])
        # The deduplicated batch is checked for rows and then merged: keep it once.
        last = cut_lineage(dedupe_last_wins(batch, ["id"], ["fetched_at", "body_id", "row_no"]))
        table = read_table(spark, folder, "appointment_state")
        if last.isEmpty():
            run.row_count = 0
        else:
            table = load_table(store, ledger, "appointments", table,
                               last.select("id", *UPDATE_COLUMNS["appointments"]), run_ts,
                               "bookings", run=run)
    return table.select(*APPOINTMENT_OUT)
