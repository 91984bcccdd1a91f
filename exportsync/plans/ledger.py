"""The run ledger: start and end events of job runs, folded per run.

A run appends a 'running' event when it starts and a 'success' (with the
rows it affected) or 'error' event (with the error text) when it ends.  A
killed run has no end event and stays 'running'.  Events are appended, never
updated, so they can arrive out of order or twice; the fold below turns any
set of events into one ledger row per run.
"""

from __future__ import annotations

import json
import time
import traceback
import uuid
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exportsync.schemas import empty_frame

EVENT_DDL = ("run_id bigint, job_name string, status string, at timestamp, "
             "row_count bigint, error string")
REPORT_DDL = "run_id bigint, table string, input_rows bigint, affected bigint, dropped bigint"
LEDGER_COLUMNS = ["id", "job_name", "status", "started_at", "finished_at", "row_count", "error"]


def fold_run_events(events: DataFrame) -> DataFrame:
    """One ledger row per run_id.

    ``started_at`` is the earliest 'running' event; the end event is the
    'success' or 'error' event with the latest time, an error winning a
    tie.  A success reports its row count (null as 0); an error reports its
    text.  Every aggregate here (a minimum, a maximum by a total order) gives
    the same result when an event is seen twice, so exact duplicates count
    once with no separate dedupe shuffle, and a stream can fold replayed
    events as they come.  The aggregation combines partial results
    map-side, so replayed or bursty runs do not skew it.
    """
    ev = events.select("run_id", "job_name", "status", "at",
                       F.col("row_count").cast("bigint").alias("row_count"), "error")
    is_end = F.col("status").isin("success", "error")
    end_rank = F.struct(F.col("at"), (F.col("status") == "error").alias("err"),
                        F.col("row_count"), F.col("error"))
    end = F.struct("status", "at", "row_count", "error", "job_name")
    agg = ev.groupBy("run_id").agg(
        F.min(F.when(F.col("status") == "running", F.col("at"))).alias("started_at"),
        F.max_by(F.when(is_end, end), F.when(is_end, end_rank)).alias("_end"),
        F.min_by(F.col("job_name"), F.struct((F.col("status") != "running").alias("late"),
                                             F.col("at"))).alias("_job"))
    done = F.col("_end").isNotNull()
    return agg.select(
        F.col("run_id").alias("id"),
        F.coalesce(F.col("_job"), F.col("_end.job_name")).alias("job_name"),
        F.when(done, F.col("_end.status")).otherwise(F.lit("running")).alias("status"),
        "started_at",
        F.col("_end.at").alias("finished_at"),
        F.when(F.col("_end.status") == "success", F.coalesce(F.col("_end.row_count"), F.lit(0)))
        .cast("bigint").alias("row_count"),
        F.when(F.col("_end.status") == "error", F.col("_end.error")).alias("error"))


def new_run_id() -> int:
    """A run id unique across concurrent drivers: milliseconds since the
    epoch in the high bits, random bits below."""
    return (int(time.time() * 1000) << 20) | (uuid.uuid4().int & 0xFFFFF)


class RunLedger:
    """Appends run events below ``root`` and folds them on read.

    Each event is one small JSON file written by the driver through the
    cluster's file system API (no Spark job), named by run, status and a
    random suffix so concurrent or replayed runs never overwrite each other.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/run_events"
        self.reports_path = f"{root.rstrip('/')}/load_reports"

    def _write_json(self, name: str, record: dict) -> None:
        """One small JSON file, written through the file system API."""
        jvm = self.spark._jvm
        target = jvm.org.apache.hadoop.fs.Path(name)
        fs = target.getFileSystem(self.spark._jsc.hadoopConfiguration())
        stream = fs.create(target, False)
        try:
            stream.write(bytearray((json.dumps(record) + "\n").encode("utf-8")))
        finally:
            stream.close()

    def _append(self, run_id: int, job_name: str, status: str, row_count: int | None = None,
                error: str | None = None, at: datetime | None = None) -> None:
        at = (at or datetime.now(timezone.utc)).astimezone(timezone.utc)
        event = {"run_id": run_id, "job_name": job_name, "status": status,
                 "at": at.strftime("%Y-%m-%dT%H:%M:%S.%fZ"), "row_count": row_count,
                 "error": error}
        self._write_json(f"{self.path}/{run_id}-{status}-{uuid.uuid4().hex[:8]}.json", event)

    def report(self, run_id: int, table: str, input_rows: int, affected: int) -> None:
        """Record what a load did to ``table``: rows it was given, keys it
        inserted or updated, and rows dropped before the merge (duplicates
        and null keys)."""
        self._write_json(f"{self.reports_path}/{run_id}-{table}-{uuid.uuid4().hex[:8]}.json",
                         {"run_id": run_id, "table": table, "input_rows": input_rows,
                          "affected": affected, "dropped": input_rows - affected})

    def reports(self) -> DataFrame:
        """Load reports: one row per load that recorded one."""
        jvm = self.spark._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self.reports_path)
        if not folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder):
            return empty_frame(self.spark, REPORT_DDL)
        return self.spark.read.schema(REPORT_DDL).json(self.reports_path)

    def events(self) -> DataFrame:
        jvm = self.spark._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self.path)
        if not folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder):
            return empty_frame(self.spark, EVENT_DDL)
        return self.spark.read.schema(EVENT_DDL).json(self.path)

    def ledger(self) -> DataFrame:
        return fold_run_events(self.events())

    def is_open(self, run_id: int) -> bool:
        """Whether the run has started and has no end event."""
        return not self.ledger().where((F.col("id") == run_id) & (F.col("status") == "running")).isEmpty()

    def close(self, run_id: int, job_name: str, row_count: int) -> None:
        """Record the success of a run whose process ended before it could."""
        self._append(run_id, job_name, "success", row_count=row_count)

    @contextmanager
    def run(self, job_name: str, run_id: int | None = None):
        """Record one run around a block.  The block sets ``run.row_count``;
        an exception is recorded as an error event with its trace and raised."""
        handle = Run(run_id if run_id is not None else new_run_id())
        self._append(handle.run_id, job_name, "running")
        try:
            yield handle
        except BaseException as exc:
            text = f"{type(exc).__name__}: {exc}\n{traceback.format_exc()}"
            self._append(handle.run_id, job_name, "error", error=text)
            raise
        self._append(handle.run_id, job_name, "success", row_count=handle.row_count)

    def _append_all(self, runs: DataFrame, status: str) -> None:
        """Append one event for each row of ``runs``, as one Spark job."""
        given = set(runs.columns)
        columns = {"status": F.lit(status), "at": F.lit(datetime.now(timezone.utc)).cast("timestamp"),
                   "row_count": F.lit(None).cast("bigint"), "error": F.lit(None).cast("string")}
        events = runs.withColumns({c: v for c, v in columns.items() if c not in given})
        events.select("run_id", "job_name", *columns).write.mode("append").json(self.path)

    @contextmanager
    def runs(self, runs: DataFrame):
        """Record every run of ``runs`` (run_id, job_name) around one block that loads them together.

        The block sets ``ends`` to how each ended: run_id, job_name, row_count, and ``error`` for a
        run that failed on its own.  An exception is recorded for all of them and raised.
        """
        self._append_all(runs, "running")
        handle = RunGroup()
        try:
            yield handle
        except BaseException as exc:
            text = f"{type(exc).__name__}: {exc}\n{traceback.format_exc()}"
            self._append_all(runs.withColumn("error", F.lit(text)), "error")
            raise
        self._append_all(handle.ends.withColumn(
            "status", F.when(F.col("error").isNull(), "success").otherwise("error")), "success")


class RunGroup:
    """Runs that are under way together."""

    def __init__(self):
        self.ends: DataFrame | None = None


class Run:
    """A run that is under way."""

    def __init__(self, run_id: int):
        self.run_id = run_id
        self.row_count: int | None = None
