"""Repair keyed tables from the source rows stored with them.

An earlier mapper may have left a column empty or got it wrong, and the export files may be gone by
now.  Each row still has its source row in ``raw``, which is mapped anew by the present rules.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exportsync.functions.text import nonempty
from exportsync.operators.profiles import (appointments_standard_fields, customers_standard_fields, field,
                                           payments_standard_fields)
from exportsync.plans.loads import RUN_TS
from exportsync.plans.reports import STATE_TABLES
from exportsync.schemas import TABLE_DDL, column_names
from exportsync.session import run_folder
from exportsync.sources.bodies import allow_repeated_members, object_members
from exportsync.sources.exports import read_table
from exportsync.sources.store import TableStore

REPLACED = "array<struct<column: string, text: string, amount: decimal(38,9), at: timestamp>>"


def remapped_fields(entity: str) -> dict[str, Column]:
    """Each business column from the source row.  Defaults such as 'active' and 'CLP' don't apply:
    they would replace stored values by guesses."""
    if entity == "appointments":
        fields = appointments_standard_fields()
    elif entity == "customers":
        fields = customers_standard_fields() | {"status": field("status")}
    else:
        fields = payments_standard_fields(amount_aliases=["total_amount"], date_aliases=["appointment_date"],
                                          locale_amounts=True) | {"currency": field("currency")}
    return {c: value for c, value in fields.items() if c not in ("id", "raw")}


def repaired(state: DataFrame, entity: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """The table with repaired columns, and ``replaced``: the new value of each column that changed.

    A value that the source row doesn't give, and a row whose ``raw`` is no JSON object, leave what
    is stored.  Rows that change get ``run_ts`` as ``updated_at``.  So a second repair changes nothing.
    """
    allow_repeated_members(state.sparkSession)
    types = dict(state.dtypes)
    records = state.withColumn("fields", object_members(F.col("raw")))
    records = records.withColumn("names", F.map_keys("fields"))
    # Mapped in a step of its own, so that each value is worked out once.
    new = {f"_new_{c}": nonempty(value) if types[c] == "string" else value
           for c, value in remapped_fields(entity).items()}
    records = records.select(*state.columns, *[value.alias(name) for name, value in new.items()])

    def change(name: str) -> Column:
        column, value = name.removeprefix("_new_"), F.col(name)
        kind = {"string": "text", "timestamp": "at"}.get(types[column], "amount")
        parts = [value if kind == part else F.lit(None) for part in ("text", "amount", "at")]
        differs = value.isNotNull() & ~value.eqNullSafe(F.col(column))
        return F.when(differs, F.struct(F.lit(column), *parts).cast(REPLACED[len("array<"):-1]))

    records = records.withColumn("replaced", F.array_compact(F.array(*[change(name) for name in new])))
    out = {name.removeprefix("_new_"): F.coalesce(name, name.removeprefix("_new_")) for name in new}
    out["updated_at"] = F.when(F.size("replaced") > 0, F.lit(run_ts).cast("timestamp")).otherwise(F.col("updated_at"))
    return records.select(*[out.get(c, F.col(c)).alias(c) for c in state.columns], "replaced")


def remap_from_raw(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS,
                   root: str | None = None) -> DataFrame:
    """Repair the three keyed tables; returns one row per replaced value.

    Each table is mapped and written once.  What was replaced is written beside the row that it
    belongs to; the declared schema keeps that column from other readers of the table.
    """
    store = TableStore(spark, root or run_folder(spark, "remap_from_raw"))
    changes = None
    for entity, name in STATE_TABLES.items():
        state = read_table(spark, folder, name).select(*column_names(TABLE_DDL[entity]))
        store.declare(entity, TABLE_DDL[entity])
        written = store.write(entity, repaired(state, entity, run_ts))
        rows = written.select(F.lit(entity).alias("entity"), "id", F.inline("replaced"))
        changes = rows if changes is None else changes.unionByName(rows)
    return changes
