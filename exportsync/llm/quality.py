"""Rate documents with an ordinal regression and keep those that are likely good.

Grades are ordered: 0 is low quality, 1 is sound but toxic text, 2 is good.  One score is learnt for
all grades, and ordered thresholds cut it: P(grade > k) = sigmoid(score - threshold k).  This gives
the expected grade and the probability of each tail; a document is kept if P(grade = 2) is at
least 0.5.

The score adds hashed features of the whole text: which words, beginnings of words and runs of
punctuation occur in it, and how often words repeat or carry marks.  Only features of `MIN_TEXTS` rated texts or more
count, and small weights are pulled to zero, so rare words don't stand in for a grade.

The model is fitted on at most `SAMPLE` rated documents, chosen by a hash of their ids, so reruns
agree.  Every document is rated.  Documents rated twice count twice; ratings with a null are
skipped.  Null and wordless texts have no features and are rated by the thresholds alone.  Without
ratings of two grades there is no model: the figures are null and every document is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from exportsync.llm.frames import column, free_name
from exportsync.llm.words import LOWER, MARKS, Words, mix, slices, words_of

BITS = 18
SAMPLE = 12_000
MIN_TEXTS = 20
STEPS = 300
SHARE_STEPS = 10
STEMS = (4, 5)

RATING = "struct<expected_grade: double, p_above_0: double, p_above_1: double, keep: boolean>"


def _distinct(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique((text << BITS) | (hashes >> np.uint64(64 - BITS)).astype(np.int64))
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def _stems(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of the first `length` bytes of each longer word."""
    longer = np.flatnonzero(found.ends - found.starts > length)
    hashes = np.full(len(longer), length, np.uint64)
    for i in range(length):
        hashes = hashes * np.uint64(257) + LOWER[found.data[found.starts[longer] + i]]
    return found.text[longer], mix(hashes)


def features(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and feature number of every feature that occurs in the texts."""
    marks = words_of(found.data, found.offsets, MARKS)
    counts = np.maximum(found.counts(), 1)
    again = np.flatnonzero((found.hashes[1:] == found.hashes[:-1]) & (found.text[1:] == found.text[:-1]))
    shares = [np.bincount(found.text[again], minlength=found.texts) / counts,
              np.minimum(marks.counts() / counts, 2)]
    steps = [(np.arange(found.texts), mix(np.uint64(1000 * (i + 1)) + (x * SHARE_STEPS).astype(np.uint64)))
             for i, x in enumerate(shares)]
    stems = [_stems(found, n) for n in STEMS]
    text, hashes = (np.concatenate(x) for x in zip(
        (found.text, found.hashes), (marks.text, mix(marks.hashes)), *steps, *stems))
    return _distinct(text, hashes)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """Weights of the hashed features and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: np.ndarray, feature: np.ndarray, texts: int) -> np.ndarray:
        """P(grade > k) of each text, a column for each threshold."""
        score = np.bincount(text, self.weights[feature], texts)
        return _sigmoid(score[:, None] - self.thresholds)


def fit(text: np.ndarray, feature: np.ndarray, grades: np.ndarray, penalty: float = 2e-4) -> OrdinalModel:
    """Maximum likelihood of the cumulative-link model with an absolute-value penalty on the weights."""
    number = int(grades.max())
    common = np.bincount(feature, minlength=1 << BITS) >= min(MIN_TEXTS, max(1, len(grades) // 20))
    text, feature = text[common[feature]], feature[common[feature]]
    used, feature = np.unique(feature, return_inverse=True)
    share = np.array([np.clip((grades > k).mean(), 1e-3, 1 - 1e-3) for k in range(number)])
    start = np.log((1 - share) / share)
    # The first threshold and the logarithms of the gaps between them keep their order.
    theta = np.concatenate(([start[0]], np.log(np.maximum(np.diff(start), 0.1))))
    weights = np.zeros(len(used))
    mean, square = np.zeros(len(used) + number), np.zeros(len(used) + number)
    low, high = grades - 1, grades
    for step in range(1, STEPS + 1):
        gaps = np.exp(theta[1:])
        cuts = np.concatenate(([-np.inf], theta[0] + np.concatenate(([0], np.cumsum(gaps))), [np.inf]))
        score = np.bincount(text, weights[feature], len(grades))
        above, below = _sigmoid(score - cuts[low + 1]), _sigmoid(score - cuts[high + 1])
        likely = np.maximum(above - below, 1e-9)
        d_above, d_below = above * (1 - above) / likely, below * (1 - below) / likely
        d_score = (d_below - d_above) / len(grades)
        d_cut = np.bincount(low + 1, d_above, number + 2) - np.bincount(high + 1, d_below, number + 2)
        d_cut = d_cut[1:-1] / len(grades)
        d_theta = np.concatenate(([d_cut.sum()], np.cumsum(d_cut[::-1])[::-1][1:] * gaps))
        slope = np.concatenate((np.bincount(feature, d_score[text], len(used)), d_theta))
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        rate = 0.1 * min(1, 3 * (1 - step / (STEPS + 1)))
        scale = rate / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        move = scale * mean / (1 - 0.9 ** step)
        weights = weights - move[:len(used)]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - scale[:len(used)] * penalty, 0)
        theta = theta - move[len(used):]
    whole = np.zeros(1 << BITS)
    whole[used] = weights
    return OrdinalModel(whole, theta[0] + np.concatenate(([0], np.cumsum(np.exp(theta[1:])))))


def _emit_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, found in slices(batch.column("text")):
            text, feature = features(found)
            edges = np.searchsorted(text, np.arange(end - start + 1))
            yield pa.record_batch({"grade": batch.column("grade").slice(start, end - start), "features": [
                feature[a:b].astype(np.int32).tobytes() for a, b in zip(edges, edges[1:])]})


def _fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One model from all rows, or none if they hold fewer than two grades."""
    sample = pa.Table.from_batches(batches, pa.schema([("grade", pa.int32()), ("features", pa.binary())]))
    grades = sample["grade"].to_numpy().astype(np.int64)
    if len(np.unique(grades)) > 1:
        each = [np.frombuffer(x.as_buffer(), np.int32) for x in sample["features"]]
        model = fit(np.repeat(np.arange(len(each), dtype=np.int32), [len(x) for x in each]),
                    np.concatenate(each), grades)
        yield pa.record_batch({"weights": [model.weights.astype(np.float32).tobytes()],
                               "thresholds": [model.thresholds.tolist()]})


def fit_on(docs: DataFrame, ratings: DataFrame, *, id: str = "doc_id", text: str = "text",
           sample: int = SAMPLE) -> OrdinalModel | None:
    """Fit the model on at most `sample` rated documents; `ratings` has `id` and `grade` (0, 1, 2)."""
    chosen = ratings.where("id IS NOT NULL AND grade IS NOT NULL").orderBy(F.xxhash64("id"), "grade").limit(sample)
    rated = docs.select(column(docs, id).alias("id"), column(docs, text).alias("text")).join(
        F.broadcast(chosen), "id").select("grade", "text")  # `sample` rows of two numbers
    # The sample is bounded, so one task can fit the model; only the weights reach the driver.
    model = rated.mapInArrow(_emit_features, "grade int, features binary").repartition(1).mapInArrow(
        _fit_sample, "weights binary, thresholds array<double>").first()
    return model and OrdinalModel(np.frombuffer(model.weights, np.float32), np.array(model.thresholds))


def _rater(model, text: str, name: str) -> Callable:
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tails = np.concatenate([model.value.tails(*features(found), end - start)
                                    for start, end, found in slices(batch.column(text))]
                                   or [np.empty((0, len(model.value.thresholds)))])
            rating = pa.StructArray.from_arrays(
                [tails.sum(axis=1), tails[:, 0], tails[:, -1], pa.array(tails[:, -1] >= 0.5)],
                ["expected_grade", "p_above_0", "p_above_1", "keep"])
            yield batch.set_column(batch.schema.get_field_index(name), name, rating)
    return rate


def with_rating(docs: DataFrame, model: OrdinalModel | None, name: str, *, text: str = "text") -> DataFrame:
    """`docs` with the rating of each text in column `name`."""
    if model is None:
        return docs.withColumn(name, F.from_json(F.lit('{"keep": true}'), RATING))
    out = docs.withColumn(name, F.lit(None).cast(RATING))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return out.mapInArrow(_rater(shared, text, name), T.StructType(out.schema.fields))


def grades_of(labels: DataFrame) -> DataFrame:
    """`id` and `grade` of labels with `quality` and `toxic` flags."""
    return labels.select(F.col("doc_id").alias("id"),
                         (F.col("quality") * (2 - F.col("toxic"))).cast("int").alias("grade"))


def keep_good(docs: DataFrame, ratings: DataFrame, **options) -> DataFrame:
    """The documents, unchanged, that are likely of the highest grade."""
    name = free_name(docs, "rating")
    return with_rating(docs, fit_on(docs, ratings, **options), name).where(F.col(name).keep).drop(name)


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The expected grade of each document, its tail probabilities and whether to keep it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_on(docs, grades_of(spark.read.parquet(f"{folder}/labels.parquet")))
    return with_rating(docs, model, "rating").select("doc_id", "rating.*")
