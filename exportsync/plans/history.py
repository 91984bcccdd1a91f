"""Every state a booking went through and when it held.

The appointments table only knows the latest state.  The history keeps what each export time says
about each booking, so that an export which turns up late still finds its place: a state that it
adds in the middle of a version splits that version.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exportsync.plans.loads import SPLIT_TS, mapped_appointments
from exportsync.session import run_folder, stored
from exportsync.sources.buckets import BucketTable
from exportsync.sources.store import TableStore

STATE = ["customer_name", "customer_email", "service_name", "starts_at", "status"]
FILE_ORDER = ["path", "export_id", "line_no"]
SEEN_DDL = ("id string, modified_at timestamp, path string, export_id bigint, line_no bigint, customer_name string, "
            "customer_email string, service_name string, starts_at timestamp, status string")


def last_seen(rows: DataFrame, *parts: str) -> DataFrame:
    """The state that each export time gives for each booking: its last row by path and line.

    Columns that depend on the export time alone can be kept as ``parts``; tasks return their rows sorted by these.
    """
    payload, keys = F.struct(*FILE_ORDER, *STATE), [*parts, "id", "modified_at"]
    return (rows.where("id IS NOT NULL").groupBy(*keys)
            .agg(F.max_by(payload, F.struct(*FILE_ORDER)).alias("_last")).select(*keys, "_last.*"))


def versions(seen: DataFrame) -> DataFrame:
    """Equal states in a row joined to one version, which holds until the next one begins."""
    in_time = Window.partitionBy("id").orderBy("modified_at")
    opens = F.coalesce(~F.struct(*STATE).eqNullSafe(F.lag(F.struct(*STATE)).over(in_time)), F.lit(True))
    return (seen.withColumn("_opens", opens).where("_opens")
            .select("id", F.col("modified_at").alias("valid_from"),
                    F.lead("modified_at").over(in_time).alias("valid_to"), *STATE))


class BookingHistory:
    """The stored history below ``root``; exports can be added in any order, and more than once."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root)
        self.table = BucketTable(self.store, "booking_states", SEEN_DDL)

    def add(self, mapped: DataFrame) -> None:
        """Take in mapped appointment rows."""
        self.merge(stored(last_seen(mapped), "history"))

    def merge(self, seen: DataFrame) -> None:
        """Take in states as from ``last_seen``; only the buckets of their bookings are rewritten."""
        done = self.store.versions(self.table.name)
        # The first states meet no others, so they are stored as they are.
        self.table.merge(seen, done[-1] + 1 if done else 0, last_seen if done else lambda first: first)

    def publish(self) -> DataFrame:
        """Write the versions of all bookings as the next ``booking_history`` table and return it."""
        return self.store.write("booking_history", versions(self.table.read()))


def booking_history(spark: SparkSession, folder: str, split_ts: datetime = SPLIT_TS,
                    root: str | None = None) -> DataFrame:
    """The history of all exported bookings.

    Exports modified from ``split_ts`` on are loaded first and the older ones are added to that
    history, as when an archive of old exports turns up.  The result does not depend on the order.
    """
    history = BookingHistory(spark, root or run_folder(spark, "booking_history"))
    recent = F.col("modified_at") >= F.lit(split_ts).cast("timestamp")
    # The exports are mapped once for both loads, and each load reads its own part.
    mapped = mapped_appointments(spark, folder).withColumn("recent", recent)
    seen = stored(last_seen(mapped, "recent"), "history", "recent")
    history.merge(seen.where("recent").drop("recent"))
    history.merge(seen.where("NOT recent").drop("recent"))
    return history.publish()
