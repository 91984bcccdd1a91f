"""What each load of an export file did to the keyed tables, and what the newest exports lack."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exportsync.operators.dedupe import dedupe_last_wins
from exportsync.plans.directory import newest_rows
from exportsync.plans.inputs import ENTITY_TABLES, listing, mapped_exports
from exportsync.plans.ledger import Run, new_run_id
from exportsync.plans.loads import RUN_TS, _store, load_table, order_columns
from exportsync.schemas import UPDATE_COLUMNS
from exportsync.session import cut_lineage
from exportsync.sources.bodies import allow_repeated_members, object_members
from exportsync.sources import listing as L
from exportsync.sources.exports import read_table


def file_counts(mapped: DataFrame, known: DataFrame) -> DataFrame:
    """Per file: mapped rows, distinct ids, and ids that neither ``known`` nor an earlier file has.

    Rows are first counted per id and file, so an id that recurs in very many rows costs no more
    than any other.
    """
    file = ["modified_at", "path", "export_id"]
    per_id = cut_lineage(mapped.groupBy("id", *file).agg(F.count("*").alias("rows")))
    given = per_id.groupBy("export_id").agg(F.sum("rows").alias("rows_given"), F.count("id").alias("ids"))
    first = per_id.where("id IS NOT NULL").groupBy("id").agg(
        F.min_by("export_id", F.struct(*file)).alias("export_id"))
    inserted = first.join(known.select("id"), "id", "left_anti").groupBy("export_id").agg(
        F.count("*").alias("inserted"))
    return given.join(inserted, "export_id", "left")


def load_report(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS,
                root: str | None = None) -> DataFrame:
    """Load every export file into its keyed table and report on each file.

    Files count as loaded one after another, by modification time; since the last row of an id
    wins, all files of an entity are merged in one pass.  Each file has its own run in the ledger,
    and its report is written to the table ``load_reports`` under the same run id.
    """
    store, ledger = _store(spark, "load_report", root)
    group = new_run_id()
    files = listing(spark, folder).where(F.col("entity").isin(*ENTITY_TABLES))
    runs = files.select("export_id", "entity", F.concat(F.lit("load_"), "entity").alias("job_name"),
                        F.shiftrightunsigned(F.xxhash64(F.lit(group), "export_id"), 1).alias("run_id"))
    with ledger.runs(runs) as ended:
        counts = []
        for entity, (cells, state_table, _) in ENTITY_TABLES.items():
            mapped = mapped_exports(entity, read_table(spark, folder, cells), files)
            state = read_table(spark, folder, state_table)
            batch = dedupe_last_wins(mapped, ["id"], order_columns()).select("id", *UPDATE_COLUMNS[entity])
            load_table(store, ledger, entity, state, batch, run_ts, f"load_{entity}", run=Run(group))
            counts.append(file_counts(mapped, state))
        report = runs.join(reduce(DataFrame.unionByName, counts), "export_id", "left").fillna(
            0, ["rows_given", "ids", "inserted"]).select(
            "run_id", "job_name", "export_id", "entity", "rows_given", "inserted",
            (F.col("ids") - F.col("inserted")).alias("updated"),
            (F.col("rows_given") - F.col("ids")).alias("dropped"))
        written = store.write("load_reports", report)
        ended.ends = written.select("run_id", "job_name", (F.col("inserted") + F.col("updated")).alias("row_count"),
                                    F.lit(None).cast("string").alias("error"))
    return written.drop("run_id", "job_name")


def source_ids(state: DataFrame, entity: str) -> DataFrame:
    """Rows of a keyed table with ``source_id``, the id that their raw source row maps to.

    A row whose raw is no JSON object keeps its own id.
    """
    allow_repeated_members(state.sparkSession)
    fields = object_members(F.col("raw"))
    is_object = fields.isNotNull()
    records = state.where(is_object).select(
        F.struct("id", "updated_at").alias("export_id"), F.lit(0).alias("line_no"),
        F.map_keys(fields).alias("names"), fields.alias("fields"))
    mapped = ENTITY_TABLES[entity][2](records).select("export_id.*", F.col("id").alias("source_id"))
    return mapped.unionByName(state.where(~is_object).select("id", "updated_at", F.col("id").alias("source_id")))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the keyed tables that the newest exports no longer hold: deleted at the source.

    An entity whose newest files are empty reports nothing, since an empty export is a failed one.
    """
    chosen = cut_lineage(L.latest_snapshot(listing(spark, folder)))
    gone = []
    for entity, (_, state_table, _) in ENTITY_TABLES.items():
        exported = cut_lineage(newest_rows(spark, folder, entity, chosen).select(
            F.col("id").alias("source_id")).distinct())
        lost = source_ids(read_table(spark, folder, state_table), entity).join(exported, "source_id", "left_anti")
        if exported.isEmpty():
            lost = lost.limit(0)
        gone.append(lost.select(F.lit(entity).alias("entity"), "id", "source_id", "updated_at"))
    return reduce(DataFrame.unionByName, gone)
