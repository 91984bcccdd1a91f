"""Assign records to weighted shards by rendezvous hashing.

Every shard bids for a record with a number that depends on the record's key, the shard and its
weight alone, and the highest bid wins.  A new shard therefore only takes records into itself, and
a removed one only gives its own away; no other record moves.

Equal keys share a shard, and so do all records with a null key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from exportsync.llm.frames import column, free_name
from exportsync.session import cut_lineage

SHARDS = 24
PARTS = 256


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, of a record with this key; each gets a share in proportion to its weight."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")

    def bid(shard: int, weight: float) -> Column:
        evenly = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        return F.struct((-F.lit(float(weight)) / F.log(evenly)).alias("bid"), F.lit(shard).alias("shard"))

    bids = [bid(i, w) for i, w in enumerate(weights)]
    return (F.greatest(*bids) if len(bids) > 1 else bids[0]).shard


def with_shard(docs: DataFrame, name: str = "shard", *, key: str = "doc_id",
               weights: Sequence[float] = (1.0,) * SHARDS) -> DataFrame:
    """`docs` with the shard of each row in a new column, `name` or `name` after underscores."""
    return docs.withColumn(free_name(docs, name), shard_of(column(docs, key), weights))


def with_slots(rows: DataFrame, shard: str, order: Sequence[str], name: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard is numbered in `PARTS` parts, each by its own task, and the parts' counts give their
    first numbers, so no task sorts a whole shard.  `rows` should be cheap to read twice.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(PARTS)))
    before = Window.partitionBy(shard).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = rows.groupBy(shard, "part").count().select(
        shard, "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy(shard, "part").orderBy(*order))
    return rows.withColumn(name, within - 1).join(
        F.broadcast(firsts), [shard, "part"]  # one row per shard and part
    ).withColumn(name, F.col(name) + F.col("first")).drop("part", "first")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    docs = with_shard(docs, weights=(1.0,) * SHARDS)
    docs = cut_lineage(with_shard(docs, "grown_shard", weights=(1.0,) * (SHARDS + 1)))
    return with_slots(docs, "shard", ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("bigint"), "grown_shard")
