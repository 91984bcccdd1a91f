"""Reports on customers: who comes back, and which booking a payment is for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exportsync.functions.dates import standardize_timestamp, utc_date
from exportsync.functions.text import strip
from exportsync.operators.dedupe import dedupe_last_wins
from exportsync.operators.profiles import chain, field, map_appointments_standard, map_payments_fuzzy
from exportsync.plans.inputs import appointment_records, payment_records
from exportsync.plans.loads import dedupe_last_wins as last_appointments
from exportsync.sources.exports import ORDER_COLUMNS


def given(text: Column) -> Column:
    """Stripped text, or null where exports leave the cell empty or write '-'."""
    return F.when(~strip(text).isin("", "-"), strip(text))


def retention(appointments: DataFrame) -> DataFrame:
    """For each month's new customers, how many have appointments in each later month.

    A customer is an email, whatever its case; months are those of ``starts_at`` in UTC.  A
    customer is reduced to its distinct months, so one with very many bookings costs little.
    """
    visits = appointments.select(F.lower(given(F.col("customer_email"))).alias("customer"),
                                 F.trunc(utc_date("starts_at"), "month").alias("month")).dropna()
    customers = visits.groupBy("customer").agg(F.collect_set("month").alias("months"))
    counts = (customers.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
              .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("customers")))
    later = F.months_between("month", "cohort").cast("int")
    # All customers of a cohort have an appointment in its first month.
    return counts.groupBy("cohort").agg(
        F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers"))).alias("cohort_size"),
        F.collect_list(F.struct(later.alias("months_later"), "customers")).alias("_months")
    ).select("cohort", F.inline("_months"), "cohort_size")


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Retention by cohort over the latest state of each appointment."""
    return retention(last_appointments(spark, folder, ["customer_email", "starts_at"]))


def match_payments(payments: DataFrame, appointments: DataFrame) -> DataFrame:
    """The appointment that each payment is for: same email, service and day.

    Both tables have ``id, email, service, at``.  A payment is given an appointment only where
    exactly one matches.  Appointments are counted per email, service and day before the join, so
    a shared front-desk email never pairs all its payments with all its appointments.
    """
    # A missing part is empty text and not null: Spark drops null keys before it joins, and would
    # work out each part once more for that.
    parts = {"_email": F.lower(given(F.col("email"))), "_service": F.lower(strip("service")),
             "_day": utc_date("at").cast("string")}
    key = {name: F.coalesce(c, F.lit("")) for name, c in parts.items()}
    booked = (appointments.withColumns(key).groupBy(*key)
              .agg(F.count(F.lit(1)).alias("candidates"), F.min("id").alias("appointment_id")))
    payments = payments.select("id", *[c.alias(name) for name, c in key.items()])
    # A payment that lacks a part of the key matches nothing.  Its id takes the place of the
    # service, so that such payments are spread over all tasks instead of meeting in one.
    complete = (F.col("_email") != "") & (F.col("_service") != "") & (F.col("_day") != "")
    payments = payments.withColumn("_complete", complete).withColumn(
        "_service", F.when(F.col("_complete"), F.col("_service")).otherwise(F.col("id")))
    candidates = F.when(F.col("_complete"), F.col("candidates"))
    return payments.join(booked, list(key), "left").select(
        "id", F.coalesce(candidates, F.lit(0)).alias("candidates"),
        F.when(candidates == 1, F.col("appointment_id")).alias("appointment_id"))


def payment_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """The appointment of each exported payment, by the latest state of both.

    Payment exports name no appointment.  Appointments count only under the id that their export
    gives; a hashed id would change with the booking.
    """
    payments = map_payments_fuzzy(payment_records(spark, folder, ordered=True), keep_order=True, extra=[
        field("customer_email").alias("email"), field("service").alias("service"),
        standardize_timestamp(field("appointment_date")).alias("at")])
    own_id = strip("own_id")
    appointments = map_appointments_standard(appointment_records(spark, folder), keep_order=True, extra=[
        chain("id", "appointment_id").alias("own_id")]).where(~own_id.isin("", "-"))
    appointments = appointments.select(
        own_id.alias("id"), F.col("customer_email").alias("email"), F.col("service_name").alias("service"),
        F.col("starts_at").alias("at"), *ORDER_COLUMNS)
    # No id is null here.  Saying so spares a search for null ids, for which Spark would name the
    # cells of each row by its header several times more.
    return match_payments(*[
        dedupe_last_wins(rows.withColumn("id", F.coalesce("id", F.lit(""))), ["id"], ORDER_COLUMNS,
                         ["email", "service", "at"])
        for rows in (payments, appointments)])
