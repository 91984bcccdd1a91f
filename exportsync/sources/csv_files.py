"""Folders of CSV export files read as all-string records.

Each file is read whole (``binaryFile``) and split by the same JVM-side CSV
grammar as fetched bodies, so headers keep their exact text, record numbers
follow the file, short records are padded with '' and surplus cells are
dropped.  A file is parsed within one task; many files spread over the
cluster.  A single file must fit in a task's memory (Spark's binary values
stop at 2 GB).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exportsync.sources.bodies import body_text, csv_cells, csv_records


def scan_csv_folder(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """One row per (data record, header position) of every CSV file:
    ``path, name, record_no, col_no, header, value``.

    ``name`` is the file name without '.csv'.  A header-only file gives no
    rows; blank lines give no record.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
             .select("path", body_text(F.col("content")).alias("_text")))
    records = files.select("path", F.posexplode(csv_records(F.col("_text"))).alias("_pos", "_rec"))
    cells = records.select("path", "_pos", csv_cells(F.col("_rec")).alias("_cells"))
    header = cells.where(F.col("_pos") == 0).select("path", F.col("_cells").alias("_header"))
    data = cells.where(F.col("_pos") > 0).join(header, "path")
    out = data.select(
        "path", F.col("_pos").cast("bigint").alias("record_no"),
        F.posexplode("_header").alias("_i", "header"), "_cells")
    return out.select(
        "path",
        F.regexp_extract("path", r"([^/]*)\.csv$", 1).alias("name"),
        "record_no", (F.col("_i") + 1).cast("int").alias("col_no"), "header",
        F.coalesce(F.get(F.col("_cells"), F.col("_i")), F.lit("")).alias("value"))
