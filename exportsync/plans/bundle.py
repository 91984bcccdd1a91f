"""Bundles of entity rows from user sources: routed by entity, and loaded into the keyed tables."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exportsync.functions.json import variant_text
from exportsync.operators.conform import conform_amount, conform_timestamp
from exportsync.operators.dedupe import dedupe_last_wins
from exportsync.plans.inputs import ENTITY_TABLES
from exportsync.plans.ledger import Run, new_run_id
from exportsync.plans.loads import RUN_TS, _store, load_table
from exportsync.schemas import UPDATE_COLUMNS
from exportsync.session import cut_lineage
from exportsync.sources import bodies
from exportsync.sources.bundle import source_records
from exportsync.sources.exports import read_table

# Members that an id is hashed from where a record has none, and the member that is a time.
ID_MEMBERS = {"appointments": ("customer_email", "starts_at", "service_name"),
              "customers": ("email", "name", "phone"),
              "payments": ("appointment_id", "amount", "paid_at")}
TIME_MEMBER = {"appointments": "starts_at", "payments": "paid_at"}


def read_json_payload(payload: str):
    """A source that returned JSON text: its bundle, or None when the text holds none."""
    def no_number(text):
        raise ValueError(f"{text} is no JSON number")

    try:
        bundle = json.loads(payload, parse_constant=no_number, parse_float=Decimal)
    except ValueError:
        return None
    return bundle if isinstance(bundle, (list, dict)) else None


def custom_source_bundle(spark: SparkSession, folder: str,
                         read: Callable[[str], object] = read_json_payload) -> DataFrame:
    """Every record that the user function ``read`` takes from what sources returned, by entity."""
    results = read_table(spark, folder, "source_results")
    records = source_records(results, read, "payload").select(F.inline("records"))
    ident = bodies.id_text(bodies.member(F.try_parse_json("record"), "id"))
    return records.select("entity", ident.alias("id"), F.col("record").alias("raw"))


def first_with_records(results: DataFrame) -> DataFrame:
    """Per run, the records of its first source by priority that has any."""
    found = results.where(F.size("records") > 0)
    first = found.groupBy("run_id").agg(F.min_by("result_id", F.struct("priority", "result_id")).alias("result_id"))
    return found.join(first, ["run_id", "result_id"], "left_semi").select(
        "run_id", "result_id", "fetched_at", F.inline("records"))


def entity_records(records: DataFrame, entity: str) -> DataFrame:
    """Records of one entity as table columns, with missing ids hashed from their members.

    ``rejected`` marks records whose time or amount cannot be read.
    """
    item = F.try_parse_json("record")
    hashed = F.substring(F.sha1(F.concat_ws("|", *[
        bodies.hash_part(bodies.member(item, m)) for m in ID_MEMBERS[entity]])), 1, 16)
    business = [c for c in UPDATE_COLUMNS[entity] if c != "raw"]
    rows = records.where(F.col("entity") == entity).select(
        "run_id", "result_id", "fetched_at", "item_no",
        F.coalesce(F.nullif(bodies.id_text(bodies.member(item, "id")), F.lit("")), hashed).alias("id"),
        *[(bodies.id_text if c == "amount" else variant_text)(bodies.member(item, c)).alias(c) for c in business],
        F.col("record").alias("raw"))
    bad = F.lit(False)
    if entity in TIME_MEMBER:
        rows = conform_timestamp(rows, TIME_MEMBER[entity]).withColumnRenamed("rejected", "bad_time")
        bad = bad | F.col("bad_time")
    if "amount" in business:
        rows = conform_amount(rows, "amount").withColumnRenamed("rejected", "bad_amount")
        bad = bad | F.col("bad_amount")
    return rows.withColumn("rejected", bad).select(
        "run_id", "result_id", "fetched_at", "item_no", "id", *UPDATE_COLUMNS[entity], "rejected")


def source_bundle_load(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS,
                       read: Callable[[str], object] = read_json_payload, root: str | None = None) -> DataFrame:
    """Load what user-written booking sources returned into the three keyed tables.

    Each run takes the first of its sources that has any record.  Rejected records go to
    ``<entity>_source_rejects``.  Every run has a ledger row, an error where all its sources failed.
    Returns the loaded rows, each with the record that won.
    """
    store, ledger = _store(spark, "source_bundle_load", root)
    results = read_table(spark, folder, "source_results")
    runs = results.select("run_id", F.lit("bookings").alias("job_name")).distinct()
    with ledger.runs(runs) as ended:
        # The user function runs once; the choice of sources and all three loads read its records.
        returned = cut_lineage(source_records(results, read, "payload").drop("payload"))
        records = first_with_records(returned)
        loaded, used = [], []
        for entity, (_, state_table, _) in ENTITY_TABLES.items():
            rows = cut_lineage(entity_records(records, entity))
            store.write(f"{entity}_source_rejects", rows.where("rejected"))
            last = cut_lineage(dedupe_last_wins(rows.where("NOT rejected"), ["id"],
                                                ["fetched_at", "result_id", "item_no"]))
            table = load_table(store, ledger, entity, read_table(spark, folder, state_table),
                               last.select("id", *UPDATE_COLUMNS[entity]), run_ts, "bookings", run=Run(new_run_id()))
            at, amount = TIME_MEMBER.get(entity), "amount" if entity == "payments" else None
            loaded.append(last.join(table.select("id", "created_at"), "id").select(
                F.lit(entity).alias("entity"), "id", "result_id", "item_no", "status",
                (F.col(amount) if amount else F.lit(None)).cast("decimal(38,9)").alias("amount"),
                (F.col(at) if at else F.lit(None)).cast("timestamp").alias("at"), "created_at"))
            used.append(last.groupBy("run_id").agg(F.count("*").alias("rows")))
        rows = reduce(DataFrame.unionByName, used).groupBy("run_id").agg(F.sum("rows").alias("row_count"))
        ended.ends = returned.groupBy("run_id").agg(
            F.count("records").alias("answers"), F.min_by("failure", F.when(
                F.col("failure").isNotNull(), F.struct("priority", "result_id"))).alias("failure")).join(
            rows, "run_id", "left").select(
            "run_id", F.lit("bookings").alias("job_name"), F.coalesce("row_count", F.lit(0)).alias("row_count"),
            F.when(F.col("answers") == 0, F.concat_ws(": ", F.lit("every source failed"), "failure")).alias("error"))
    return reduce(DataFrame.unionByName, loaded)
