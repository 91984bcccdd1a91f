"""Group near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

A text is the weighted set of its runs of five words; a run weighs its count in the text times
its inverse document frequency.  Two texts are linked when the weighted Jaccard similarity of
their sets is at least `similarity`, and a class is a connected group of links.

1. Document frequencies are counted over the whole corpus in a table of 2^18 hashed cells.  The
   share of documents that reaches a cell by chance depends on the length of the texts, not on
   their number, so the weights mean the same at every size.
2. Each text gets 64 improved consistent weighted samples, in 16 bands of 4.  Texts with a
   similarity of 0.8 share a band with a probability of 0.9998.
3. Exact copies are folded into one text.  Texts that share a bucket are compared with the
   bucket's leader, the text that meets the most others.  A comparison first looks at a sketch of
   the samples and then takes the exact weighted Jaccard similarity.  Links form classes.
4. In buckets that still hold several classes, texts are compared wherever two texts of different
   classes share one of their rarest shingles, which no pair of similar texts can avoid, and what
   is less rare could still make them similar.  Texts whose classes are joined are never compared
   again, so a large group of near copies, or of texts around one common passage, costs about its
   size, not its square.

Null text counts as empty.  Equal texts always share a class, wordless ones included; other
wordless texts stand alone.  Rows may repeat and ids may be null: each row gets its text's class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from exportsync.llm.frames import column, free_name
from exportsync.llm.words import Words, mix, slices
from exportsync.operators.components import connected_components
from exportsync.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 16, 4
SKETCH = BANDS * BAND_ROWS // 16
CELL_BITS = 18
CELL_BLOCK = 4096


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the texts of one task: in how many each cell occurs; block -1 has their number."""
    counts, texts = np.zeros(1 << CELL_BITS, np.int64), 0
    for batch in batches:
        texts += batch.num_rows
        for _, _, found in slices(batch.column(0)):
            text, hashes = found.shingles(SHINGLE_WORDS)
            seen = np.unique((text << CELL_BITS) | _cells(hashes))
            counts += np.bincount(seen & ((1 << CELL_BITS) - 1), minlength=len(counts))
    if texts:
        blocks = counts.reshape(-1, CELL_BLOCK)
        yield pa.record_batch({"block": pa.array([-1, *range(len(blocks))], pa.int32()),
                               "counts": [np.int64(texts).tobytes(), *map(np.ndarray.tobytes, blocks)]})


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            total[block] = total.get(block, 0) + np.frombuffer(counts.as_buffer(), np.int64)
    if total:
        yield pa.record_batch({"block": pa.array(list(total), pa.int32()),
                               "counts": [x.tobytes() for x in total.values()]})


def cell_weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of each cell, from all rows of the text column `texts`."""
    schema = "block int, counts binary"
    rows = texts.mapInArrow(_count_cells, schema).repartition("block").mapInArrow(
        _add_blocks, schema).collect()
    blocks = {r.block: np.frombuffer(r.counts, np.int64) for r in rows}
    if not blocks:
        return np.ones(1 << CELL_BITS, np.float32)
    number = blocks.pop(-1)[0]
    counts = np.concatenate([blocks[k] for k in sorted(blocks)])
    return (1 + np.log((1 + number) / (1 + counts))).astype(np.float32)


class WeightedSampler:
    """Improved consistent weighted sampling of shingle sets.

    A sample of a set is the element that minimises c / (y * e^r), where ln y = r * (t - b),
    t = floor(ln weight / r + b), b is uniform and r and c follow Gamma(2, 1); the three depend
    on the element and the sample's number alone.  Two sets share a sample with a probability
    equal to their weighted Jaccard similarity.  The minimum itself stands for element and t.
    """

    def __init__(self, weights: np.ndarray, bands: int = BANDS, rows: int = BAND_ROWS):
        self.weights, self.bands, self.rows = weights, bands, rows
        random = np.random.default_rng(11)
        self.seeds = random.integers(1, 1 << 63, bands * rows).astype(np.uint64)
        self.r = random.gamma(2, 1, 1 << 16).astype(np.float32)
        self.exponential = -np.log((np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float32)

    def weighted(self, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, hash and weight of each distinct shingle."""
        text, hashes = found.shingles(SHINGLE_WORDS)
        if not len(text):
            return text, hashes, np.empty(0, np.float32)
        order = np.argsort(hashes ^ mix(text.astype(np.uint64)))
        text, hashes = text[order], hashes[order]
        new = np.flatnonzero(np.concatenate(
            ([True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))))
        times = np.diff(np.append(new, len(text)))
        by_text = np.argsort(text[new], kind="stable")
        new, times = new[by_text], times[by_text]
        return text[new], hashes[new], (times * self.weights[_cells(hashes[new])]).astype(np.float32)

    def bands_of(self, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Texts with words, the bucket of each in every band, and its sketch: four bits of each
        sample, then the weight of the whole text."""
        text, hashes, weight = self.weighted(found)
        if not len(text):
            return text, np.empty((0, self.bands), np.int64), np.empty((0, SKETCH + 1), np.int64)
        first = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
        log_weight = np.log(weight)
        samples = np.empty((len(first), len(self.seeds)), np.float32)
        for i, seed in enumerate(self.seeds):
            x = (hashes ^ seed) * np.uint64(0xD6E8FEB86659FD93)
            x ^= x >> np.uint64(32)
            x *= np.uint64(0xD6E8FEB86659FD93)
            draws = x.view(np.uint16).reshape(-1, 4)
            r = self.r.take(draws[:, 1])
            c = self.exponential.take(draws[:, 2])
            c += self.exponential.take(draws[:, 3])
            b = draws[:, 0] * np.float32(2.0 ** -16)
            t = log_weight / r
            t += b
            np.floor(t, out=t)
            t -= b
            t += np.float32(1)
            t *= r
            np.log(c, out=c)
            c -= t
            samples[:, i] = np.minimum.reduceat(c, first)
        bits = samples.view(np.uint32).astype(np.uint64).reshape(len(first), self.bands, self.rows)
        key = np.broadcast_to(np.arange(self.bands, dtype=np.uint64), bits.shape[:2])
        for i in range(self.rows):
            key = mix(key * np.uint64(31) + bits[:, :, i] + np.uint64(1))
        four = (mix(bits.reshape(len(first), SKETCH, -1)) & np.uint64(15)) << np.arange(0, 64, 4, np.uint64)
        total = np.add.reduceat(weight.astype(np.float64), first).astype(np.int64)
        sketch = np.column_stack((np.bitwise_or.reduce(four, axis=2).view(np.int64), total))
        return text[first], key.view(np.int64), sketch

    def rarest(self, found: Words, least: float) -> tuple[np.ndarray, ...]:
        """The rarest shingles of each text, up to a share of 1 - `least` of its weight: text, hash,
        and the weight of the shingle and all less rare ones.

        Two texts with a similarity of `least` or more have one of these in common: if their
        first common shingle, by rarity, came later in one of them, what they share would weigh
        less than that share.
        """
        text, hashes, weight = self.weighted(found)
        order = np.lexsort((hashes, -self.weights[_cells(hashes)], text))
        text, hashes, weight = text[order], hashes[order], weight[order].astype(np.float64)
        total = np.bincount(text, weight, found.texts)
        before = np.cumsum(weight) - weight - (np.cumsum(total) - total)[text]
        rare = before <= (1 - least) * total[text] * (1 + 1e-6) + 1e-6
        return text[rare], hashes[rare], (total[text] - before)[rare]

    def similarity(self, a: pa.Array, b: pa.Array) -> np.ndarray:
        """Weighted Jaccard similarity of the texts of two columns, row by row."""
        sides = [self._sets(x) for x in (a, b)]
        row, hashes, weight = (np.concatenate([x[i] for x in sides]) for i in range(3))
        total = np.bincount(row, weight, len(a))
        order = np.argsort(hashes ^ mix(row.astype(np.uint64)))
        row, hashes, weight = row[order], hashes[order], weight[order]
        both = np.flatnonzero((hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1]))
        shared = np.bincount(row[both], np.minimum(weight[both], weight[both + 1]), len(a))
        return shared / np.maximum(total - shared, 1e-9)

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        parts = [(text + start, hashes, weight) for start, _, found in slices(texts)
                 for text, hashes, weight in [self.weighted(found)]]
        return tuple(np.concatenate([p[i] for p in parts]) for i in range(3))


def _bander(sampler) -> Callable:
    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands: list = [[]] * batch.num_rows
            sketches: list = [[]] * batch.num_rows
            for start, _, found in slices(batch.column("text")):
                for text, keys, sketch in zip(*sampler.value.bands_of(found)):
                    bands[start + text], sketches[start + text] = keys, sketch
            yield pa.record_batch({"id": batch.column("id"), "digest": batch.column("digest"),
                                   "bands": pa.array(bands, pa.list_(pa.int64())),
                                   "sketch": pa.array(sketches, pa.list_(pa.int64()))})
    return band


def _verifier(sampler, least: float) -> Callable:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                near = sampler.value.similarity(part.column("text_a"), part.column("text_b")) >= least
                yield part.select(["a", "b"]).filter(pa.array(near))
    return verify


def _rarest(sampler, least: float) -> Callable:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, found in slices(batch.column("text")):
                text, shingles, rest = sampler.value.rarest(found, least)
                rows = batch.select(["node", "component", "sketch"]).take(pa.array(text + start))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(shingles.view(np.int64)), pa.array(rest)],
                                                 [*rows.schema.names, "shingle", "rest"])
    return emit


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _alike(a: str, b: str, similarity: float) -> Column:
    """Whether two sketches allow the similarity.

    The lighter text must weigh at least `similarity` of the heavier one.  Texts with a similarity
    of 0.8 differ in 12 of 64 samples on average, and in more than 26 once in 20,000 pairs.
    """
    weights = F.col(a)[SKETCH], F.col(b)[SKETCH]
    different = F.lit(0)
    for i in range(SKETCH):
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseAND(F.lit(0x1111111111111111))
        different = different + F.bit_count(x)
    differs = (1 - similarity) * 15 / 16
    most = BANDS * BAND_ROWS * differs + 4.5 * (BANDS * BAND_ROWS * differs * (1 - differs)) ** 0.5
    return (F.least(*weights) + 1 >= F.greatest(*weights) * similarity) & (different <= most)


def _open_buckets(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of the buckets whose texts belong to several classes so far."""
    of = shared.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = of.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")
                                     ).where("least < most").select("bucket")
    return cut_lineage(of.join(mixed, "bucket"))


def _rare_pairs(rare: DataFrame, similarity: float) -> DataFrame:
    """Pairs of texts that share one of their rarest shingles and can still be similar.

    At the first shingle that two texts share, by rarity, all that is rarer is not shared, so they
    share at most the lighter rest.  Pairs for which that is too little are left out.
    """
    mixed = rare.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most")
                                        ).where("least < most")
    rare = cut_lineage(rare.join(mixed, "shingle"))
    partners = rare.where("component > least").select(
        "shingle", F.struct("node", "component", "sketch", "rest").alias("other"))
    total = F.col("sketch")[SKETCH] + F.col("other.sketch")[SKETCH]
    enough = F.least("rest", "other.rest") * (1 + similarity) * (1 + 1e-6) >= total * similarity
    near = (F.col("other.component") != F.col("component")) & _alike("other.sketch", "sketch", similarity)
    return rare.join(partners, "shingle").where(near & enough).select(
        F.least("other.node", "node").alias("a"), F.greatest("other.node", "node").alias("b")).distinct()


def text_classes(docs: DataFrame, *, id: str = "doc_id", text: str = "text",
                 similarity: float = SIMILARITY) -> DataFrame:
    """The class of each distinct text: `digest` (MD5 of the text), the text's smallest id `id`
    and `class_id`, the smallest id in the class; `keeper` marks one text of each class."""
    spark = docs.sparkSession
    rows = docs.select(column(docs, id).alias("id"), _digest(column(docs, text)).alias("digest"),
                       F.coalesce(column(docs, text), F.lit("")).alias("text"))
    sampler = spark.sparkContext.broadcast(WeightedSampler(cell_weights(rows.select("text"))))
    id_type = rows.schema["id"].dataType.simpleString()
    banded = rows.mapInArrow(_bander(sampler), f"id {id_type}, digest binary, bands array<bigint>, "
                             "sketch array<bigint>")
    texts = cut_lineage(banded.groupBy("digest").agg(
        F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
    ).withColumn("node", F.monotonically_increasing_id()))

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs of nodes whose texts are similar enough."""
        side = lambda x: bodies.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}"))
        return cut_lineage(pairs.join(side("a"), "a").join(side("b"), "b")
                           .mapInArrow(_verifier(sampler, similarity), "a bigint, b bigint").distinct())

    buckets = texts.select("node", "sketch", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = cut_lineage(buckets.join(sizes, "bucket"))
    met = shared.groupBy("node").agg(F.sum("n").alias("met"))
    leaders = shared.join(met, "node").groupBy("bucket").agg(
        F.max(F.struct("met", "node", "sketch")).alias("leader"))
    shared = cut_lineage(shared.drop("n").join(leaders, "bucket"))
    near = (F.col("leader.node") != F.col("node")) & _alike("leader.sketch", "sketch", similarity)
    compared = cut_lineage(shared.where(near).select(F.col("leader.node").alias("a"), F.col("node").alias("b")).distinct())
    # Only texts that meet others are needed again.
    wanted = texts.select("node", "digest", F.col("id").alias("first_id")).join(met.select("node"), "node")
    bodies = cut_lineage(rows.join(wanted, "digest").where(F.col("id").eqNullSafe(F.col("first_id")))
                         .select("node", "text"))
    links = verified(compared)
    classes = connected_components(links)

    left = _open_buckets(shared, classes).select("node", "component", "sketch").distinct()
    rare = bodies.join(left, "node").select("node", "component", "sketch", "text").mapInArrow(
        _rarest(sampler, similarity), "node bigint, component bigint, sketch array<bigint>, shingle bigint, rest double")
    last = cut_lineage(_rare_pairs(rare, similarity).join(compared, ["a", "b"], "left_anti"))
    classes = connected_components(links.union(verified(last)))

    of = texts.select("node", "digest", "id").join(classes, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    best = of.groupBy("component").agg(F.min(F.struct(F.isnull("id"), "id", "node")).alias("best"))
    return of.join(best, "component").select(
        "digest", "id", F.col("best.id").alias("class_id"),
        (F.col("best.node") == F.col("node")).alias("keeper"))


def with_class(docs: DataFrame, name: str, *, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """`id` and class of every row of `docs`, the class in column `name`."""
    rows = docs.select(column(docs, id), _digest(column(docs, text)).alias("digest of text"))
    classes = text_classes(docs, id=id, text=text, **options)
    return rows.join(classes.select(F.col("digest").alias("digest of text"), F.col("class_id").alias(name)),
                     "digest of text").drop("digest of text")


def keep_one_of_each(docs: DataFrame, *, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One whole row of each class: the one with the smallest id."""
    digest, first = free_name(docs, "digest"), free_name(docs, "first_id")
    keepers = text_classes(docs, id=id, text=text, **options).where("keeper").select(
        F.col("digest").alias(digest), F.col("id").alias(first))
    return (docs.withColumn(digest, _digest(column(docs, text))).join(keepers, digest)
            .where(column(docs, id).eqNullSafe(F.col(first))).dropDuplicates([digest]).drop(digest, first))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the class of near duplicates it belongs to."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_class(docs, "class_id")
