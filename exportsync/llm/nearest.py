"""Exact nearest neighbours by inner product, as a join of quantised blocks.

Vectors are packed into blocks.  Each block of queries meets each block of candidates in one row
of a keyed join, and the tasks work through the pairs of blocks in tiles:

1. Components are rounded to int8 with one scale per vector.  A tile's products of these codes
   approximate the inner products, and the rounding errors give a bound on how far they are off.
2. A pair whose upper bound is below the query's `k`-th best score so far cannot be among its
   nearest and is dropped.  The others are computed in double precision from the given vectors.
3. Each pair of blocks yields at most `k` candidates a query, which are merged by rank.

Nothing is lost: the bound holds for every pair, so the result equals a full comparison.

Vectors that are null, empty or zero, or hold null or non-finite components, take no part, nor do
vectors without an id.  Only vectors of the same length are compared.  Rows with the query's id are
not its neighbours.  Equal scores are ranked by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from exportsync.llm.frames import column

BLOCK_BYTES = 4 << 20
TILE = 1024
# Candidates are dealt into groups of so many blocks, and into `GROUPS` at least.
GROUP_BLOCKS = 8
GROUPS = 32
# Sums of int8 products are exact in float32 up to this length.
EXACT_LENGTH = (1 << 24) // 127 ** 2

PACKED = "dim int, block bigint, ids binary, vectors binary"
FOUND = "query_id bigint, vec_id bigint, score double"


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of at most `BLOCK_BYTES` of vectors of one length."""
    held: dict[int, list] = {}

    def block(dim: int) -> pa.RecordBatch:
        ids, vectors = (np.concatenate(x) for x in zip(*held.pop(dim)))
        return pa.record_batch({"dim": pa.array([dim], pa.int32()), "block": pa.array([int(ids[0])]),
                                "ids": [ids.tobytes()], "vectors": [vectors.tobytes()]})

    for batch in batches:
        ids, lists = batch.column(0).to_numpy(), batch.column(1)
        lengths = np.diff(lists.offsets.to_numpy())
        values, starts = lists.values.to_numpy(), lists.offsets.to_numpy()
        for dim in np.unique(lengths):
            rows = np.flatnonzero(lengths == dim)
            step = max(1, BLOCK_BYTES // (8 * int(dim)))
            for at in range(0, len(rows), step):
                some = rows[at:at + step]
                held.setdefault(int(dim), []).append(
                    (ids[some], values[starts[some][:, None] + np.arange(dim)]))
                if sum(len(x[0]) for x in held[int(dim)]) >= step:
                    yield block(int(dim))
    for dim in list(held):
        yield block(dim)


class Codes:
    """Vectors rounded to int8, with the sizes that bound the error of their products."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.scale = np.abs(vectors).max(axis=1) / 127
        self.codes = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        self.length = np.sqrt((vectors ** 2).sum(axis=1))
        self.error = np.sqrt(((vectors - self.codes * self.scale[:, None]) ** 2).sum(axis=1))

    def products(self, other: Codes, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Approximate products with vectors `start` to `end` of `other`, and their largest errors.

        With q = q' + e and c = c' + f, the product q c - q' c' = e c + q' f is at most
        |e| |c| + (|q| + |e|) |f|.
        """
        near = self.codes.astype(np.float32) @ other.codes[start:end].astype(np.float32).T
        near = near * (self.scale[:, None] * other.scale[None, start:end])
        off = (self.error[:, None] * other.length[None, start:end]
               + (self.length + self.error)[:, None] * other.error[None, start:end])
        length = self.codes.shape[1]
        rounding = 1e-6 + (length * 2.0 ** -22 if length > EXACT_LENGTH else 0)
        return near, off * (1 + 1e-5) + rounding * self.length[:, None] * other.length[None, start:end]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _nearest(query_ids: np.ndarray, queries: Codes, ids: np.ndarray, candidates: Codes, k: int
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The `k` best candidates of each query in one pair of blocks."""
    best = [(np.empty(0, np.int64), np.empty(0))] * len(query_ids)
    least = np.full(len(query_ids), -np.inf)
    for start in range(0, len(ids), TILE):
        end = min(start + TILE, len(ids))
        near, off = queries.products(candidates, start, end)
        own = query_ids[:, None] == ids[None, start:end]
        low = np.where(own, -np.inf, near - off)
        if end - start > k:  # k candidates of this tile alone score at least this much
            least = np.maximum(least, np.partition(low, -k, axis=1)[:, -k])
        row, at = np.nonzero((near + off >= least[:, None]) & ~own)
        score = np.concatenate([
            (queries.vectors[row[i:i + 65536]] * candidates.vectors[start + at[i:i + 65536]]).sum(axis=1)
            for i in range(0, len(row), 65536)] or [np.empty(0)])
        edges = np.searchsorted(row, np.arange(len(query_ids) + 1))
        for q in np.flatnonzero(np.diff(edges)):
            some = slice(edges[q], edges[q + 1])
            of = np.concatenate((best[q][0], ids[start + at[some]]))
            scores = np.concatenate((best[q][1], score[some]))
            order = _best(scores, of, k)
            best[q] = of[order], scores[order]
            if len(order) == k:
                least[q] = max(least[q], scores[order[-1]])
    return (np.repeat(query_ids, [len(x[0]) for x in best]), np.concatenate([x[0] for x in best]),
            np.concatenate([x[1] for x in best]))


def _compare(k: int):
    def unpacked(ids: pa.Scalar, vectors: pa.Scalar, dim: int) -> tuple[np.ndarray, Codes]:
        ids = np.frombuffer(ids.as_buffer(), np.int64)
        return ids, Codes(np.frombuffer(vectors.as_buffer(), np.float64).reshape(-1, dim))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, *blocks in zip(*(batch.column(c) for c in ("dim", "q_ids", "q_vectors", "ids", "vectors"))):
                query_ids, queries = unpacked(*blocks[:2], dim.as_py())
                ids, candidates = unpacked(*blocks[2:], dim.as_py())
                for at in range(0, len(query_ids), TILE):
                    some = query_ids[at:at + TILE]
                    found = _nearest(some, Codes(queries.vectors[at:at + TILE]), ids, candidates, k)
                    yield pa.record_batch(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found))))
    return compare


def nearest(vectors: DataFrame, queries: Column, k: int = 20, *, id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """`query_id`, `rank`, `vec_id` and `score` of the `k` nearest rows of each row in `queries`."""
    rows = vectors.where(column(vectors, id).isNotNull() & usable(column(vectors, vector)))
    packed = [x.select(column(x, id).cast("bigint"), column(x, vector).cast("array<double>"))
              .mapInArrow(_pack, PACKED) for x in (rows.where(queries), rows)]
    size = rows.agg(F.sum(8 * F.size(column(rows, vector)))).first()[0] or 0
    groups = max(GROUPS, size // (GROUP_BLOCKS * BLOCK_BYTES))
    asked = packed[0].select("dim", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"),
                             F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
    held = packed[1].withColumn("group", F.pmod(F.xxhash64("block"), F.lit(groups)).cast("int"))
    found = held.join(asked, ["dim", "group"]).mapInArrow(_compare(k), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, F.col("vec_id") % 20 == 0)
