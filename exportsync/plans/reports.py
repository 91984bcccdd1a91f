"""Reports over the keyed tables, the mapped batches and the run ledger."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exportsync.functions.text import is_empty, strip
from exportsync.plans.ledger import LEDGER_COLUMNS, fold_run_events
from exportsync.sources.exports import read_table


def recent_rows(table: DataFrame, columns: Sequence[str], n: int = 10,
                order_col: str = "created_at") -> DataFrame:
    """The first ``n`` rows by ``order_col`` descending (nulls last), ties by
    id ascending, with a 1-based ``rank``.

    The limit runs as a per-partition top-n merged on one task, so only
    ``n`` rows per partition move; ranking then touches ``n`` rows.
    """
    order = [F.col(order_col).desc_nulls_last(), F.col("id").asc()]
    top = table.select(order_col, *columns).orderBy(*order).limit(n)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", *columns))


def recent_appointments(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Newest appointments by creation time."""
    return recent_rows(read_table(spark, folder, "appointment_state"),
                       ["id", "customer_name", "customer_email", "service_name", "starts_at",
                        "status"], n)


def recent_payments(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Newest payments by creation time."""
    return recent_rows(read_table(spark, folder, "payment_state"),
                       ["id", "appointment_id", "amount", "currency", "status", "method",
                        "paid_at"], n)


def recent_customers(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Newest customers by creation time."""
    return recent_rows(read_table(spark, folder, "customer_state"),
                       ["id", "name", "email", "phone", "status"], n)


def run_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """One ledger row per run folded from its start and end events."""
    return fold_run_events(read_table(spark, folder, "run_events"))


def recent_runs(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Newest ledger rows by start time (runs without a start last)."""
    return recent_rows(run_ledger(spark, folder), LEDGER_COLUMNS, n, order_col="started_at")


STATE_TABLES = {"appointments": "appointment_state", "customers": "customer_state",
                "payments": "payment_state"}


def entity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the three booking tables, one labelled row each."""
    out = None
    for entity, table in STATE_TABLES.items():
        df = read_table(spark, folder, table).agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(entity).alias("entity"), "rows")
        out = df if out is None else out.unionByName(df)
    return out


def id_profile_of(batches: dict[str, DataFrame]) -> DataFrame:
    """Per batch: rows, exact distinct ids (null counted as one value when
    present) and empty ids (null or '')."""
    out = None
    for entity, df in batches.items():
        prof = df.agg(
            F.count(F.lit(1)).alias("rows"),
            (F.count_distinct("id") + F.max(F.col("id").isNull().cast("int"))).alias("distinct_ids"),
            F.count_if(is_empty(F.col("id"))).alias("empty_ids"))
        prof = prof.select(F.lit(entity).alias("entity"), "rows",
                           F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
                           F.col("empty_ids").cast("bigint"))
        out = prof if out is None else out.unionByName(prof)
    return out


def id_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct ids and empty ids of each fuzzy-mapped batch."""
    from exportsync.plans import mapping
    return id_profile_of({
        "appointments": mapping.map_appointments_fuzzy(spark, folder),
        "customers": mapping.map_customers_fuzzy(spark, folder),
        "payments": mapping.map_payments_fuzzy(spark, folder),
    })


def load_summary_of(batches: dict[str, DataFrame]) -> DataFrame:
    """Per entity and in total: input rows, rows affected (distinct non-null
    ids) and rows dropped before the load (duplicates plus null keys).

    Ids are counted per entity, so only one row of each reaches the total.
    """
    per_entity = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("input_rows"), F.count_distinct("id").alias("affected"))
        .withColumn("entity", F.lit(entity)) for entity, df in batches.items()])
    both = per_entity.rollup("entity").agg(F.sum("input_rows").alias("input_rows"), F.sum("affected").alias("affected"))
    return both.select("entity", "input_rows", "affected", (F.col("input_rows") - F.col("affected")).alias("dropped"))


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows dropped before, and affected by, a standard load of each entity."""
    from exportsync.plans import mapping
    return load_summary_of({
        "appointments": mapping.map_appointments_standard(spark, folder),
        "customers": mapping.map_customers_standard(spark, folder),
        "payments": mapping.map_payments_standard(spark, folder),
    })


def approx_contact_profile(spark: SparkSession, folder: str, rsd: float = 0.015) -> DataFrame:
    """Per appointment export file: rows, and approximate distinct customer
    emails (stripped, lower-cased, empty not counted) and ids.

    HyperLogLog++ sketches merge map-side, so a file holding a third of all
    rows, or one email on a tenth of them, costs one small sketch per task.
    The sketch is sized to the accuracy asked for: ``rsd=0.015`` gives 8,192
    registers (a standard error of about 1.2%), so 5% is four standard
    errors and an estimate is within it with probability far above 0.95,
    at half the memory per file that 1% would take.
    """
    from exportsync.plans import mapping
    mapped = mapping.map_appointments_standard(spark, folder)
    email = F.lower(strip(F.col("customer_email")))
    return mapped.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.when(~is_empty(email), email), rsd).alias("approx_emails"),
        F.approx_count_distinct("id", rsd).alias("approx_ids"))


def export_reject_report(spark: SparkSession, folder: str, source_tz: str = "UTC") -> DataFrame:
    """Per appointment export file: rows, start dates rejected by the
    conform step, empty start dates, and ids that had to be hashed."""
    from exportsync.operators import profiles
    from exportsync.operators.conform import conform_timestamp
    from exportsync.plans.inputs import appointment_records, listing
    _, generated = profiles.appointment_natural_id()
    records = appointment_records(spark, folder).withColumn("hashed", generated)
    conformed = conform_timestamp(profiles.map_appointments_fuzzy(records, extra=["hashed"]),
                                  "starts_at", source_tz)
    per_file = conformed.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("rejected").alias("rejected"),
        F.count_if(~F.col("rejected") & F.col("starts_at").isNull()).alias("null_dates"),
        F.count_if("hashed").alias("hashed_ids"))
    files = listing(spark, folder).select("export_id", "path")
    return (per_file.join(files, "export_id")
            .select("export_id", "path", *[F.col(c).cast("bigint") for c in
                                          ("rows", "rejected", "null_dates", "hashed_ids")]))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# reports above return; tests compare the Spark jobs with it.

ENTITY_COUNTS_SQL = """
SELECT 'appointments' AS entity, count(*) AS rows FROM appointment_state
UNION ALL SELECT 'customers', count(*) FROM customer_state
UNION ALL SELECT 'payments', count(*) FROM payment_state
"""

RECENT_APPOINTMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS INTEGER) AS rank,
       id, customer_name, customer_email, service_name, starts_at, status
FROM appointment_state ORDER BY created_at DESC NULLS LAST, id LIMIT 10
"""

RECENT_PAYMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS INTEGER) AS rank,
       id, appointment_id, amount, currency, status, method, paid_at
FROM payment_state ORDER BY created_at DESC NULLS LAST, id LIMIT 10
"""

RECENT_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS INTEGER) AS rank,
       id, name, email, phone, status
FROM customer_state ORDER BY created_at DESC NULLS LAST, id LIMIT 10
"""

RUN_LEDGER_SQL = """
WITH ev AS (SELECT DISTINCT run_id, job_name, status, "at", row_count, error FROM run_events),
starts AS (
  SELECT run_id, min("at") AS started_at, arg_min(job_name, "at") AS job_name
  FROM ev WHERE status = 'running' GROUP BY run_id),
ends AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY "at" DESC, (status = 'error') DESC,
                                 row_count DESC NULLS LAST, error DESC NULLS LAST) AS rn
    FROM ev WHERE status IN ('success', 'error')) WHERE rn = 1)
SELECT r.run_id AS id, coalesce(s.job_name, e.job_name) AS job_name,
       coalesce(e.status, 'running') AS status, s.started_at, e."at" AS finished_at,
       CASE WHEN e.status = 'success' THEN coalesce(e.row_count, 0) END AS row_count,
       CASE WHEN e.status = 'error' THEN e.error END AS error
FROM (SELECT DISTINCT run_id FROM ev) r
LEFT JOIN starts s USING (run_id) LEFT JOIN ends e USING (run_id)
"""

RECENT_RUNS_SQL = f"""
WITH ledger AS ({RUN_LEDGER_SQL})
SELECT CAST(row_number() OVER (ORDER BY started_at DESC NULLS LAST, id) AS INTEGER) AS rank, *
FROM ledger ORDER BY started_at DESC NULLS LAST, id LIMIT 10
"""
