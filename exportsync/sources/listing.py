"""File listings: newest snapshot per folder and entity, and the archive.

A listing has one row per export file (``export_id, path, modified_at`` and
more).  An entity's file is recognised by its name, ``<entity>_*.csv``;
repeat downloads (``name (1).csv``) count as files of the same entity.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exportsync.functions.dates import utc_date
from exportsync.session import cut_lineage

ENTITIES = ("appointments", "customers", "payments")
ARCHIVE_DDL = ("export_id bigint, path string, modified_at timestamp, entity string, "
               "snapshot_date date")


def folder_of(path: Column) -> Column:
    """Path up to, not including, the last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def name_of(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def entity_of_name(name: Column, entities: Sequence[str] = ENTITIES) -> Column:
    """The entity whose ``<entity>_`` prefix and '.csv' suffix the file name
    has (case-sensitive), else null."""
    out = None
    for e in entities:
        hit = name.startswith(f"{e}_") & name.endswith(".csv")
        out = F.when(hit, F.lit(e)) if out is None else out.when(hit, F.lit(e))
    return out


def newest_per(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per ``keys``, the row with the greatest modified_at, ties to the
    greatest path, then the greatest export_id.  A grouped ``max_by``:
    partial results are combined map-side."""
    rank = F.struct("modified_at", "path", "export_id")
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), rank).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in cols])


def latest_snapshot(listing: DataFrame, cutoff: datetime | None = None,
                    entities: Sequence[str] = ENTITIES) -> DataFrame:
    """Per (folder, entity), the newest export file, by name pattern; with
    ``cutoff`` only files modified at or after it are candidates."""
    files = listing.select("export_id", "path", "modified_at",
                           folder_of(F.col("path")).alias("folder"),
                           entity_of_name(name_of(F.col("path")), entities).alias("entity"))
    files = files.where(F.col("entity").isNotNull())
    if cutoff is not None:
        files = files.where(F.col("modified_at") >= F.lit(cutoff).cast("timestamp"))
    return newest_per(files, ["folder", "entity"], ["export_id", "path", "modified_at"])


def _exists(spark, path: str) -> bool:
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def archive_snapshots(listing: DataFrame, archive_path: str) -> DataFrame:
    """Add export files to an archive partitioned by entity and UTC day; a
    later export of a day replaces that day's partition.  Returns the
    archive read back.

    Only the partitions of days present in ``listing`` are rewritten
    (dynamic partition overwrite); their current content is merged with the
    new files first, so rerunning with the same input changes nothing and an
    older export arriving late does not displace a newer one.
    """
    spark = listing.sparkSession
    new = listing.select("export_id", "entity", "path", "modified_at",
                         utc_date(F.col("modified_at")).alias("snapshot_date"))
    if _exists(spark, archive_path):
        old = spark.read.schema(ARCHIVE_DDL).parquet(archive_path)
        days = new.select("entity", "snapshot_date").distinct()
        old = old.join(days, ["entity", "snapshot_date"], "left_semi").select(*new.columns)
        candidates = cut_lineage(new.unionByName(old))
    else:
        candidates = new
    last = newest_per(candidates, ["entity", "snapshot_date"], ["export_id", "path", "modified_at"])
    (last.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("entity", "snapshot_date").parquet(archive_path))
    return spark.read.schema(ARCHIVE_DDL).parquet(archive_path).select(
        "entity", "snapshot_date", "export_id", "path", "modified_at")
