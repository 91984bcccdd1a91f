"""Session settings and the shared folder jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def get_session(master: str | None = None, app_name: str = "exportsync",
                shuffle_partitions: int | None = None,
                checkpoint_dir: str | None = None) -> SparkSession:
    """Return a session configured for these jobs.

    Adaptive execution stays on so that shuffles coalesce, skewed joins split
    and small sides become broadcasts from runtime sizes.  Times are UTC.
    Checkpoint files of DataFrames that are no longer referenced are removed
    by Spark's cleaner, so a long-running scheduler does not fill the shared
    checkpoint folder.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not _configured_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return root or spark.sparkContext.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their tables, archives and stream checkpoints below it, so the
    folder must be visible to every executor (HDFS, S3 or a shared mount).
    """
    root = _configured_root(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/exportsync/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder, so a lost executor
    recomputes from there instead of from the raw inputs."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """``df`` written to a new Parquet table below the checkpoint folder and read back.

    It cuts lineage as ``cut_lineage`` does.  Columns are compressed, which
    checkpoints are not, so large intermediate tables take far less disk.
    Readers of some values of a column that it is ``partition_by`` skip all other rows.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
