"""Outages: stretches in which a sync job failed run after run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exportsync.functions.dates import utc_date
from exportsync.plans.reports import run_ledger


def numbered_by_success(runs: DataFrame) -> DataFrame:
    """Runs with ``successes``: how many runs of their job succeeded up to and including each.

    Runs are counted within each day first and days are added up after that, so no task has to
    sort the whole past of a job that runs all the time.
    """
    runs = runs.withColumns({"succeeded": F.col("status") == "success", "day": utc_date("started_at")})
    days = runs.groupBy("job_name", "day").agg(F.count_if("succeeded").alias("_of_day"))
    before = Window.partitionBy("job_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col("job_name").alias("_job"), F.col("day").alias("_day"),
                       F.coalesce(F.sum("_of_day").over(before), F.lit(0)).alias("_earlier"))
    within = Window.partitionBy("job_name", "day").orderBy("started_at", "id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (runs.withColumn("_today", F.count_if("succeeded").over(within))
            .join(days, F.col("job_name").eqNullSafe(F.col("_job")) & (F.col("day") == F.col("_day")))
            .withColumn("successes", F.col("_earlier") + F.col("_today"))
            .drop("_job", "_day", "_earlier", "_today", "day"))


def outages(ledger: DataFrame) -> DataFrame:
    """One row per longest unbroken series of runs of one job without a success.

    Failed runs with the same number of successes before them are one outage.  A success begins
    the group of its own number and also ends the group before it, so one aggregation sees an
    outage with the successes on either side.  Runs without a start are left out; a run that is
    still 'running' counts as failed, as killed runs stay so.
    """
    runs = numbered_by_success(ledger.where("started_at IS NOT NULL"))
    number = F.col("successes")
    sides = F.when(F.col("succeeded"), F.array(F.struct(number.alias("outage"), F.lit("before").alias("side")),
                                               F.struct((number - 1).alias("outage"), F.lit("after").alias("side")))
                   ).otherwise(F.array(F.struct(number.alias("outage"), F.lit("in").alias("side"))))
    order = F.struct("started_at", "id")
    failed, errored = F.col("side") == "in", (F.col("side") == "in") & (F.col("status") == "error")
    return (runs.select("*", F.inline(sides)).groupBy("job_name", "outage").agg(
                F.min(F.when(failed, order)).alias("_first"),
                F.count_if(failed).alias("failed_runs"),
                F.max(F.when(F.col("side") == "before", F.col("finished_at"))).alias("last_success_at"),
                F.max(F.when(F.col("side") == "after", F.col("finished_at"))).alias("recovered_at"),
                F.max_by("error", F.when(errored, order)).alias("last_error"))
            .where("failed_runs > 0")
            .select("job_name", F.col("_first.id").alias("first_run_id"), F.col("_first.started_at").alias("started_at"),
                    "failed_runs", "last_success_at", "recovered_at", "last_error"))


def sync_outages(spark: SparkSession, folder: str) -> DataFrame:
    """When each job was down, how old its data had become and when it recovered."""
    return outages(run_ledger(spark, folder))
