"""Mix sources to target weights by repeating and leaving out whole documents.

A source's target and size give the expected number of copies of its documents.  The whole part is
taken for certain.  The fraction is decided by pivotal rounding: two documents exchange expected
words, one giving what the other gains, until one of them is taken or left for certain; the other
goes on to meet the next.  The exchange is random, keeps each document's expected copies and never
changes the total.  The last open document is rounded to the nearer side, which misses by up to half of it.

So the documents of a source are rounded in classes by length, the longest first.  What one class
misses is made up by the next: its shorter documents are taken a little more or less often.  In the end a
source misses its target by at most half of one of its shortest documents.

The meetings form a tree: documents are dealt into chunks, each chunk leaves one undecided
document, and those are dealt into chunks again.  No task sees more than about `CHUNK` documents of
a source at once.  Every draw is a hash of the keys, so reruns agree.

Rows with the same id and source are decided together.  Null is a source of its own, and null or
wordless texts have no words: they are copied the whole number of times.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from exportsync.llm.frames import column, free_name
from exportsync.operators.joins import joined_to_groups
from exportsync.session import cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
CHUNK = 256
# Shares of a source's documents that are no longer than those of each class but the first.
CLASSES = (0.6, 0.3, 0.1)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """`source`, its size and its target; the targets add up to the size of all sources.

    In the order of their names, null last, sources get `weights` in turn.  A target never exceeds
    `most_copies` times its source; what that leaves over is shared by the others by weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    given = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most_copies))
    # In the order of limit over weight, a source is at its limit while an even share of what the
    # earlier ones leave would exceed it.
    everything = Window.orderBy("reach", "turn").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.orderBy("reach", "turn").rowsBetween(Window.unboundedPreceding, -1)
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    free = F.min(F.when(F.col("share") <= F.col("reach"), F.struct("reach", "turn", "share"))).over(everything)
    return (sources.withColumn("turn", turn).withColumn("weight", given).withColumn("limit", limit)
            .withColumn("reach", F.col("limit") / F.col("weight")).withColumn("share", share)
            .withColumn("target", F.least("limit", F.col("weight") * free.share))
            .select("source", "source_size", "rows", F.coalesce("target", "limit").alias("target")))


def _meet(state: Column, other: Column) -> Column:
    """One exchange between the undecided document and the next; decides one of them."""
    mine = state.open
    rise = F.least(mine.size - mine.mass, other.mass)
    fall = F.least(mine.mass, other.size - other.mass)
    draw = F.shiftrightunsigned(F.xxhash64(mine.key, other.key, F.lit(5)), 11) / F.lit(2.0 ** 53)
    rises = draw * (rise + fall) < fall
    settled = F.when(rises, mine.size - mine.mass <= other.mass).otherwise(mine.mass <= other.size - other.mass)
    moved = F.when(rises, -rise).otherwise(fall)
    decided = F.struct(F.when(settled, mine.id).otherwise(other.id).alias("id"),
                       F.when(settled, mine.size).otherwise(other.size).alias("size"), (settled == rises).alias("taken"))
    left = F.when(settled, _with_mass(other, other.mass + moved)).otherwise(_with_mass(mine, mine.mass - moved))
    return F.struct(left.alias("open"), F.concat(state.decided, F.array(decided)).alias("decided"))


def _with_mass(unit: Column, mass: Column) -> Column:
    return F.struct(unit.order.alias("order"), unit.key.alias("key"), unit.id.alias("id"), unit.size.alias("size"), mass.alias("mass"))


def rounded(units: DataFrame) -> DataFrame:
    """`source`, `id`, `size` and whether the unit is `taken`: gets the copy that its fraction stands for.

    `units` has `source`, `id`, `size`, the expected words `mass` of the fraction, and `rows`, the
    number of rows of its source.
    """
    id_type = units.schema["id"].dataType.simpleString()
    start = F.expr(f"CAST(array() AS array<struct<id: {id_type}, size: double, taken: boolean>>)")
    key = F.xxhash64("id", F.lit(3))
    chunks = F.ceil(F.col("rows") / CHUNK)
    left = units.select("source", F.pmod(key, chunks).alias("chunk"), F.struct(
        (-F.col("size")).alias("order"), key.alias("key"), "id", F.col("size").cast("double").alias("size"), "mass").alias("unit"))
    most, out = (units.agg(F.max(chunks)).first()[0] or 1), None
    while True:
        met = F.aggregate(F.slice("units", F.lit(2), F.size("units")),
                          F.struct(F.col("units")[0].alias("open"), start.alias("decided")), _meet)
        left = cut_lineage(left.groupBy("source", "chunk").agg(F.array_sort(F.collect_list("unit")).alias("units"))
                           .select("source", "chunk", met.alias("met")))
        decided = left.select("source", F.explode("met.decided").alias("d")).select("source", "d.*")
        out = decided if out is None else out.union(decided)
        if most <= 1:
            last = F.col("met.open")
            return out.union(left.select("source", last.id, last.size, (2 * last.mass > last.size)))
        most = -(-most // CHUNK)
        left = left.select("source", F.floor(F.col("chunk") / CHUNK).alias("chunk"),
                           F.col("met.open").alias("unit"))


def _with_figures(units: DataFrame, figures: DataFrame) -> DataFrame:
    """`units` with the figures of their source, among them the number `n` of its units."""
    # As part of a struct, null equals null.
    return joined_to_groups(units.withColumn("of", F.struct("source")), figures.withColumn("of", F.struct("source")).drop(
        "source"), "of").drop("of")


def rounded_by_length(units: DataFrame) -> DataFrame:
    """As `rounded`, in classes from long to short documents, each making up for what the last one missed."""
    cuts = units.groupBy("source").agg(F.percentile("size", F.lit(list(CLASSES))).alias("cuts"), F.count("*").alias("n"))
    units = cut_lineage(_with_figures(units.drop("rows"), cuts).withColumn(
        "class", F.size(F.filter("cuts", lambda cut: F.col("size") <= cut))).drop("cuts", "n"))
    missed = cuts.select(F.col("source").alias("of"), F.lit(0.0).alias("missed"))
    out = []
    for number in range(len(CLASSES) + 1):
        some = units.where(F.col("class") == number)
        sums = cut_lineage(some.groupBy("source").agg(
            F.count("*").alias("n"), F.sum("mass").alias("masses"), F.sum(F.col("size") - F.col("mass")).alias("rest")
        ).join(missed, F.col("source").eqNullSafe(F.col("of")), "right").drop("source").withColumnRenamed("of", "source"))
        more = F.when(F.col("rest") > 0, F.least(F.col("missed") / F.col("rest"), F.lit(1.0))).otherwise(0.0)
        less = F.when(F.col("masses") > 0, F.greatest(F.col("missed") / F.col("masses"), F.lit(-1.0))).otherwise(0.0)
        mass = F.when(F.col("missed") > 0, F.col("mass") + (F.col("size") - F.col("mass")) * more).otherwise(
            F.col("mass") * (1 + less))
        taken = cut_lineage(rounded(_with_figures(some, sums.where("n IS NOT NULL")).select(
            "source", "id", "size", F.col("n").alias("rows"), mass.alias("mass"))))
        out.append(taken)
        words = taken.groupBy("source").agg(F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0.0)).alias("words"))
        missed = sums.withColumnRenamed("source", "of").join(words, F.col("source").eqNullSafe(F.col("of")), "left").select("of", (
            F.col("missed") + F.coalesce("masses", F.lit(0.0)) - F.coalesce("words", F.lit(0.0))).alias("missed"))
    return reduce(DataFrame.union, out)


def copies(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """`source`, `id`, `copies` and the source's figures, for rows with `source`, `id` and `size`."""
    targets = source_targets(sized, weights, most_copies)
    expected = F.when(F.col("source_size") > 0, F.least(
        F.col("target") / F.col("source_size"), F.lit(float(most_copies)))).otherwise(F.lit(1.0))
    targets = cut_lineage(targets.withColumn("expected", expected).withColumn("whole", F.floor("expected")))
    units = sized.groupBy("source", "id").agg(F.sum("size").alias("size"))
    units = units.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "id", "size", "rows", (F.col("size") * (F.col("expected") - F.col("whole"))).alias("mass"))
    taken = rounded_by_length(units).withColumnRenamed("source", "s")
    return taken.join(targets, F.col("s").eqNullSafe(F.col("source"))).select(
        "source", "id", (F.col("whole") + F.col("taken").cast("int")).cast("int").alias("copies"),
        "source_size", "target")


def _joined(rows: DataFrame, decided: DataFrame, source: Column, id: Column) -> DataFrame:
    return rows.join(decided, source.eqNullSafe(decided["source of copies"]) & id.eqNullSafe(decided["id of copies"])
                     ).drop("source of copies", "id of copies")


def mix(docs: DataFrame, *, id: str = "doc_id", source: str = "source", text: str = "text", **options) -> DataFrame:
    """The rows of `docs`, each as often as the mix takes it."""
    sized = cut_lineage(docs.select(column(docs, source).alias("source"), column(docs, id).alias("id"),
                                    word_count(column(docs, text)).alias("size")))
    times, copy = free_name(docs, "copies"), free_name(docs, "copy")
    decided = copies(sized, **options).where("copies > 0").select(
        F.col("source").alias("source of copies"), F.col("id").alias("id of copies"), F.col("copies").alias(times))
    return _joined(docs, decided, column(docs, source), column(docs, id)).withColumn(
        copy, F.explode(F.sequence(F.lit(1), F.col(times)))).drop(times, copy)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    sized = cut_lineage(spark.read.parquet(f"{folder}/documents.parquet").select(
        "source", F.col("doc_id").alias("id"), word_count(F.col("text")).alias("size")))
    decided = copies(sized).withColumnsRenamed({"source": "source of copies", "id": "id of copies"})
    return _joined(sized, decided, F.col("source"), F.col("id")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).cast("bigint").alias("taken"), "source")
