"""Snapshot selection, the snapshot archive and the directory load."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exportsync.operators.dedupe import dedupe_last_wins
from exportsync.operators.joins import rows_with_keys
from exportsync.plans.inputs import ENTITY_TABLES, listing, mapped_exports
from exportsync.plans.loads import RUN_TS, _store, counted, load_table, order_columns
from exportsync.schemas import UPDATE_COLUMNS
from exportsync.session import cut_lineage, run_folder
from exportsync.sources import listing as L
from exportsync.sources.exports import read_table

DEFAULT_CUTOFF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The newest export file per folder and entity."""
    return L.latest_snapshot(listing(spark, folder)).select(
        "folder", "entity", "export_id", "path", "modified_at")


def snapshot_since(spark: SparkSession, folder: str,
                   cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The newest export file per folder and entity modified at or after
    ``cutoff``."""
    return L.latest_snapshot(listing(spark, folder), cutoff).select(
        "folder", "entity", "export_id", "path", "modified_at")


def snapshot_archive(spark: SparkSession, folder: str, archive_path: str | None = None) -> DataFrame:
    """Archive the export files by entity and day and read the archive back."""
    path = archive_path or f"{run_folder(spark, 'snapshot_archive')}/archive"
    return L.archive_snapshots(listing(spark, folder), path)


def newest_rows(spark: SparkSession, folder: str, entity: str, chosen: DataFrame) -> DataFrame:
    """Standard-mapped rows of the chosen files of one entity, with their
    export order.  The chosen file ids are pushed into the cell scan, so
    only the newest files' rows are read."""
    files = listing(spark, folder).join(
        chosen.where(F.col("entity") == entity).select("export_id"), "export_id", "left_semi")
    cells = rows_with_keys(read_table(spark, folder, ENTITY_TABLES[entity][0]), files, "export_id")
    return mapped_exports(entity, cells, files.withColumn("entity", F.lit(entity)))


def directory_load(spark: SparkSession, folder: str, write: bool = True,
                   run_ts: datetime = RUN_TS, root: str | None = None) -> DataFrame:
    """Load the newest export file per entity of each folder into the keyed
    tables: customers first, then appointments, then payments.

    Returns, per loaded (entity, id), the export row that won.  With
    ``write=False`` nothing is written and each entity's run reports zero
    rows.
    """
    store, ledger = _store(spark, "directory_load", root)
    chosen = cut_lineage(L.latest_snapshot(listing(spark, folder)))
    winners = []
    for entity, (_, state_table, _) in ENTITY_TABLES.items():
        with ledger.run(f"directory_{entity}") as run:
            mapped, given = counted(newest_rows(spark, folder, entity, chosen))
            # The winning rows feed both the load and the result: keep them once.
            last = cut_lineage(dedupe_last_wins(mapped, ["id"], order_columns()))
            run.row_count = 0
            if write:
                load_table(store, ledger, entity, read_table(spark, folder, state_table),
                           last.select("id", *UPDATE_COLUMNS[entity]), run_ts,
                           f"directory_{entity}", input_rows=given, run=run)
        winners.append(last.select(F.lit(entity).alias("entity"), "id", "export_id", "line_no"))
    out = winners[0]
    for w in winners[1:]:
        out = out.unionByName(w)
    return out


# Reference SQL (DuckDB) for the snapshot choice; tests compare with it.

_SNAPSHOT_FILES_SQL = """
  SELECT export_id, path, modified_at, folder,
         CASE WHEN starts_with(name, 'appointments_') AND suffix(name, '.csv') THEN 'appointments'
              WHEN starts_with(name, 'customers_') AND suffix(name, '.csv') THEN 'customers'
              WHEN starts_with(name, 'payments_') AND suffix(name, '.csv') THEN 'payments'
         END AS entity
  FROM (SELECT export_id, path, modified_at,
               regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
               regexp_extract(path, '([^/]*)$', 1) AS name FROM export_files)
"""

LATEST_SNAPSHOT_SQL = f"""
SELECT folder, entity, export_id, path, modified_at FROM (
  SELECT *, row_number() OVER (PARTITION BY folder, entity
                               ORDER BY modified_at DESC, path DESC, export_id DESC) AS rn
  FROM ({_SNAPSHOT_FILES_SQL}) WHERE entity IS NOT NULL) WHERE rn = 1
"""

SNAPSHOT_SINCE_SQL = f"""
SELECT folder, entity, export_id, path, modified_at FROM (
  SELECT *, row_number() OVER (PARTITION BY folder, entity
                               ORDER BY modified_at DESC, path DESC, export_id DESC) AS rn
  FROM ({_SNAPSHOT_FILES_SQL})
  WHERE entity IS NOT NULL AND modified_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00') WHERE rn = 1
"""
