"""Which customer records are one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exportsync.functions.text import strip
from exportsync.operators.components import connected_components
from exportsync.operators.joins import joined_to_groups
from exportsync.plans.loads import customers_sync
from exportsync.session import cut_lineage

PHONE_DIGITS = 8


def contacts(customers: DataFrame) -> DataFrame:
    """The ``id`` and ``contact`` by which records are linked: emails without case and
    surrounding white space, and the last digits of phones, so that country codes don't matter."""
    email = F.lower(strip("email"))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    return customers.select("id", F.explode(F.array(
        F.when(~email.isin("", "-"), F.concat(F.lit("email "), email)),
        F.when(F.length(digits) >= PHONE_DIGITS, F.concat(F.lit("phone "), F.right(digits, F.lit(PHONE_DIGITS)))))
    ).alias("contact")).where("contact IS NOT NULL")


def identities(customers: DataFrame) -> DataFrame:
    """The person behind each customer record: ``id``, ``person_id`` and how many ``records`` it has.

    Each record is linked to the smallest id that has the same email or phone, so a contact that
    very many records share gives one link per record.  A person is everything that is linked,
    also through others, and is named by the smallest id among it.
    """
    found = cut_lineage(contacts(customers))
    groups = found.groupBy("contact").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1")
    links = cut_lineage(joined_to_groups(found, groups, "contact").select(F.col("id").alias("a"), F.col("least").alias("b")))
    persons = connected_components(links, hubs=True).withColumnsRenamed({"node": "id", "component": "person_id"})
    named = cut_lineage(customers.select("id").join(persons, "id", "left").withColumn(
        "person_id", F.coalesce("person_id", "id")))
    sizes = named.groupBy("person_id").agg(F.count("*").alias("n"))
    return joined_to_groups(named, sizes, "person_id").select("id", "person_id", F.col("n").alias("records"))


def customer_identities(spark: SparkSession, folder: str) -> DataFrame:
    """The persons among all customers after every customer export is loaded."""
    return identities(customers_sync(spark, folder).select("id", "email", "phone"))
