"""Keyed tables kept as versioned Parquet folders.

A table cannot be overwritten while it is being read, and Parquet has no
MERGE, so each load writes the merged table as a new version folder
``<root>/<table>/v<NNNNNN>`` and readers take the newest complete version
(one with Spark's ``_SUCCESS`` marker).  A failed write leaves no marker and
is never read.  The store assumes one writer per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exportsync.schemas import TABLE_DDL, empty_frame, empty_table


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system ------------------------------------------------------
    def _fs(self):
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _is_complete(self, path: str) -> bool:
        jvm, fs = self._fs()
        return fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS"))

    def versions(self, name: str) -> list[int]:
        jvm, fs = self._fs()
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        if not fs.exists(folder):
            return []
        out = []
        for status in fs.listStatus(folder):
            base = status.getPath().getName()
            if status.isDirectory() and base.startswith("v") and base[1:].isdigit():
                if self._is_complete(f"{self.root}/{name}/{base}"):
                    out.append(int(base[1:]))
        return sorted(out)

    def version_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:06d}"

    # -- tables -----------------------------------------------------------
    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def schema_path(self, name: str) -> str:
        return f"{self.root}/{name}/_schema.ddl"

    def declared_schema(self, name: str) -> str | None:
        """The DDL schema declared for ``name`` (see ``declare``), if any."""
        jvm, fs = self._fs()
        path = jvm.org.apache.hadoop.fs.Path(self.schema_path(name))
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        finally:
            stream.close()
        return bytes(data).decode("utf-8")

    def declare(self, name: str, ddl: str) -> None:
        """Declare the schema of ``name``.  Readers use it, so a column added
        here reads as null in files written before, with no data rewritten.
        The declaration is one small file written through the file system
        API, with no Spark job."""
        jvm, fs = self._fs()
        stream = fs.create(jvm.org.apache.hadoop.fs.Path(self.schema_path(name)), True)
        try:
            stream.write(bytearray(ddl.encode("utf-8")))
        finally:
            stream.close()

    def read(self, name: str) -> DataFrame:
        """The newest version of ``name``; an empty table of the known schema
        when nothing was written yet."""
        versions = self.versions(name)
        ddl = self.declared_schema(name)
        if not versions:
            if ddl:
                return empty_frame(self.spark, ddl)
            if name in TABLE_DDL:
                return empty_table(self.spark, name)
            raise FileNotFoundError(f"table {name} has no version under {self.root}")
        reader = self.spark.read.schema(ddl) if ddl else self.spark.read
        return reader.parquet(self.version_path(name, versions[-1]))

    def partitions(self, name: str, version: int, column: str) -> dict[str, str]:
        """Path of each partition of a version that was written ``partition_by`` a column."""
        jvm, fs = self._fs()
        found = fs.listStatus(jvm.org.apache.hadoop.fs.Path(self.version_path(name, version)))
        return {s.getPath().getName()[len(column) + 1:]: s.getPath().toString()
                for s in found if s.getPath().getName().startswith(f"{column}=")}

    def write(self, name: str, df: DataFrame, version: int | None = None,
              partition_by: str | None = None) -> DataFrame:
        """Write ``df`` as version ``version`` of ``name`` (default: the next
        one) and return it read back.  Writing a version that is already
        complete does nothing, so a replayed stream batch that names its
        version by batch id is idempotent."""
        versions = self.versions(name)
        if version is None:
            version = (versions[-1] + 1) if versions else 1
        path = self.version_path(name, version)
        if version not in versions:
            df.write.mode("overwrite").parquet(path, partitionBy=partition_by)
        # The writer's schema is known, so reading back infers nothing.
        return self.spark.read.schema(df.schema).parquet(path)

    def read_before(self, name: str, version: int) -> DataFrame:
        """The newest complete version of ``name`` older than ``version``."""
        older = [v for v in self.versions(name) if v < version]
        if not older:
            return self.read(name)
        return self.spark.read.parquet(self.version_path(name, older[-1]))

    def register(self, name: str) -> None:
        """Expose the newest version as a temporary view named ``name``."""
        self.read(name).createOrReplaceTempView(name)
