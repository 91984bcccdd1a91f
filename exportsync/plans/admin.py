"""Table administration over a table store: audit, schema evolution, reset.

The store's tables are folders of versions (see ``sources.store``), so these
jobs touch metadata and write at most empty versions; they never rewrite
rows.  Row counts come from one Spark aggregation per table, unioned into a
single job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from exportsync.schemas import TABLE_DDL, empty_frame
from exportsync.sources.store import TableStore

EXPECTED_TABLES = ("leads", "appointments", "customers", "payments", "job_runs")
BOOKING_TABLES = ("appointments", "customers", "payments", "job_runs")


def _counts(store: TableStore, names: Sequence[str]) -> DataFrame | None:
    out = None
    for name in names:
        part = store.read(name).agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("table"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def table_audit(store: TableStore, expected: Sequence[str] = EXPECTED_TABLES) -> DataFrame:
    """Per expected table: whether it exists and its row count (null when
    absent)."""
    spark = store.spark
    present = [t for t in expected if store.exists(t)]
    listing = spark.createDataFrame([(t, t in present) for t in expected],
                                    "table string, present boolean")
    counts = _counts(store, present)
    if counts is None:
        return listing.withColumn("row_count", F.lit(None).cast("bigint"))
    return (listing.join(counts, "table", "left")
            .select("table", "present", F.col("row_count").cast("bigint")))


def evolve_table_schema(store: TableStore,
                        expected: Mapping[str, str] = TABLE_DDL) -> DataFrame:
    """Create missing tables and add missing columns, repeatably.

    A missing table gets an empty first version; an existing one gets the
    missing columns declared, so its rows read null in them.  Returns one
    row per (table, column) after the run, with whether it existed before.
    """
    spark = store.spark
    rows = []
    for name, ddl in expected.items():
        want = StructType.fromDDL(ddl)
        if store.exists(name):
            have = store.read(name).schema
            had = {f.name for f in have.fields}
            fields = list(have.fields) + [f for f in want.fields if f.name not in had]
        else:
            had = set()
            fields = list(want.fields)
        new_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        if not store.exists(name):
            store.write(name, empty_frame(spark, new_ddl))
        if len(fields) > len(had) or store.declared_schema(name) != new_ddl:
            store.declare(name, new_ddl)
        rows += [(name, f.name, f.dataType.simpleString(), f.name in had) for f in fields]
    return spark.createDataFrame(rows, "table string, column string, type string, existed boolean")


def reset_tables(store: TableStore, tables: Sequence[str] = BOOKING_TABLES,
                 report: Sequence[str] = EXPECTED_TABLES) -> DataFrame:
    """Empty ``tables`` (keeping their schemas) and confirm the counts.

    Emptying writes an empty version, so earlier versions stay readable for
    recovery.  Other tables, such as the leads, are left untouched.
    """
    spark = store.spark
    for name in tables:
        store.write(name, empty_frame(spark, store.read(name).schema))
    counts = _counts(store, [t for t in report if store.exists(t)])
    flags = spark.createDataFrame([(t, t in tables) for t in report], "table string, emptied boolean")
    out = flags.join(counts, "table", "left").select(
        "table", F.col("row_count").cast("bigint"), "emptied")
    bad = out.where(F.col("emptied") & (F.col("row_count") != 0)).limit(1).count()
    if bad:
        raise RuntimeError("a table was not emptied")
    return out
