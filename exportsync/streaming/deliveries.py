"""Keep the leads table current as lead sheets are edited.

Sheets arrive as versions of their rows.  A row stands from its delivery until its next version, and is
read by the header that stands at the time; a sheet without one is read by cell positions.  So all
versions of a sheet give the periods in which each lead stood in it.  From these follow a lead's first
load and its values when it last stood, however many deliveries a micro-batch holds.

A micro-batch maps only the sheets that it touches, and rewrites only the buckets of the tables that
hold their rows and leads.  Leads are never deleted.  A delivery that arrives late counts from its own time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exportsync.functions.text import is_empty
from exportsync.schemas import TABLE_DDL, UPDATE_COLUMNS
from exportsync.session import cut_lineage
from exportsync.sources.buckets import BucketTable
from exportsync.sources.sheets import map_leads
from exportsync.sources.store import TableStore

DELIVERY_DDL = "sheet_id bigint, row_no bigint, delivered_at timestamp, cells array<string>"
SHEET_LEAD_DDL = ("id string, sheet_id bigint, row_no bigint, since timestamp, until timestamp, name string, "
                  "email string, phone string, source string, raw string")
START, END = "0001-01-01 00:00:00", "9999-12-31 00:00:00"


def sheet_rows(store: TableStore) -> BucketTable:
    """Every delivered version of every sheet row."""
    return BucketTable(store, "sheet_rows", DELIVERY_DDL, key="sheet_id")


def sheet_leads(store: TableStore) -> BucketTable:
    """For each lead and sheet: since when it stood there, until when, and its last row."""
    return BucketTable(store, "sheet_leads", SHEET_LEAD_DDL)


def leads_table(store: TableStore) -> BucketTable:
    return BucketTable(store, "leads", TABLE_DDL["leads"])


def standing_rows(rows: DataFrame) -> DataFrame:
    """Row versions as grids that each have one header: ``sheet_id`` names a sheet and the time its header
    came, and each row has the time ``since`` and ``until`` which it stood with that header."""
    start, end = (F.lit(t).cast("timestamp") for t in (START, END))
    versions = Window.partitionBy("sheet_id", "row_no").orderBy("delivered_at")
    rows = cut_lineage(rows.withColumn("until", F.coalesce(F.lead("delivered_at").over(versions), end))
                       .withColumnRenamed("delivered_at", "since"))
    heads = rows.where("row_no = 0").select(
        "sheet_id", F.col("since").alias("head_since"), F.col("until").alias("head_until"), F.col("cells").alias("head"))
    before = heads.groupBy("sheet_id").agg(F.min("head_since").alias("head_until")).select(
        "sheet_id", start.alias("head_since"), "head_until", F.lit(None).cast("array<string>").alias("head"))
    eras = heads.unionByName(before)
    standing = rows.where("row_no > 0").join(eras, "sheet_id", "left").where(
        "head_since IS NULL OR since < head_until AND head_since < until")
    sheet = F.struct("sheet_id", F.coalesce("head_since", start).alias("head_since")).alias("sheet_id")
    return standing.select(sheet, "row_no", "cells", F.greatest("since", "head_since").alias("since"),
                           F.least("until", "head_until").alias("until")).unionByName(
        heads.select(sheet, F.lit(0).cast("bigint").alias("row_no"), F.col("head").alias("cells"),
                     F.col("head_since").alias("since"), F.col("head_until").alias("until")))


def last_standing(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, since when there was a lead, and the last row by (sheet_id, row_no) of those that stood longest."""
    payload = [c for c in rows.columns if c not in (*keys, "since")]
    return rows.groupBy(*keys).agg(F.min("since").alias("since"), F.max_by(
        F.struct(*payload), F.struct("until", "sheet_id", "row_no")).alias("last")).select(*keys, "since", "last.*")


def leads_of_sheets(rows: DataFrame) -> DataFrame:
    """The rows of ``sheet_leads`` that all versions of some sheets' rows give."""
    mapped = map_leads(standing_rows(rows), keep_cells=True, carry=["since", "until"])
    ready = mapped.where(~F.col("all_empty") & ~is_empty(F.col("id"))).drop("all_empty")
    return last_standing(ready.withColumn("sheet_id", F.col("sheet_id.sheet_id")), ["id", "sheet_id"])


def merge_deliveries(store: TableStore, delivered: DataFrame, batch_id: int) -> None:
    """Bring the tables up to date with one micro-batch.  A replay writes only what is missing."""
    version, leads = batch_id + 1, leads_table(store)
    if version in store.versions(leads.name):
        return
    rows, found = sheet_rows(store), sheet_leads(store)
    delivered = delivered.select("sheet_id", "row_no", "delivered_at", "cells")
    rows.merge(delivered, version, lambda all: all.dropDuplicates(["sheet_id", "row_no", "delivered_at"]))
    touched = delivered.select("sheet_id").distinct()
    history = rows.read(only=rows.touched(touched, version)).join(touched, "sheet_id", "left_semi")
    changes = cut_lineage(leads_of_sheets(history))

    buckets = found.touched(changes, version)
    if version not in store.versions(found.name):
        kept = found.read(version, buckets).join(changes, ["id", "sheet_id"], "left_anti")
        found.write(kept.unionByName(changes), version)
    last = last_standing(found.read(only=buckets), ["id"])
    leads.write(last.select("id", *UPDATE_COLUMNS["leads"], F.col("since").alias("created_at"),
                            F.col("since").alias("updated_at")), version)


def leads_stream(spark: SparkSession, folder: str, root: str, glob: str = "*.parquet",
                 files_per_batch: int | None = None, trigger: dict | None = None):
    """Start the stream over Parquet files of delivered sheet rows; returns the streaming query."""
    store = TableStore(spark, root)
    reader = spark.readStream.schema(DELIVERY_DDL).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (reader.parquet(folder).writeStream
            .foreachBatch(lambda delivered, batch_id: merge_deliveries(store, delivered, batch_id))
            .option("checkpointLocation", f"{root}/checkpoints/deliveries")
            .trigger(**(trigger or {"availableNow": True}))
            .start())
