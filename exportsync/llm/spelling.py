"""Group spelling variants: rare words that are one edit away from a much more frequent word.

Two words are near if one inserted, deleted or replaced character turns one into the other.  That
holds if their common prefix and common suffix together reach the longer word's length less one.

1. The longer word's length is cut into parts of about three characters.  Near words agree in
   everything but the part with the edit, so words are grouped by what remains without that part.
2. Groups are cut into tiles: blocks of at most about `BLOCK` words, each paired with itself and the others,
   so no task ever holds a large group.
3. A tile's words are matrices of code points, aligned at their starts and at their ends.  Comparing
   rows gives common prefixes and suffixes.  The end of the common prefix says which part has the
   edit, so each near pair is found in one tile only.  A tile returns one row per word.

All pairs are covered, so the result is exact.  A word's form is its near word with most occurrences
(ties: the first in code-point order), if it occurs `ratio` times as often.  Its root is where the
forms lead in the end.  Null words are left out; case and accents count as differences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from exportsync.llm.frames import column
from exportsync.session import cut_lineage

PART = 3
MAX_PARTS = 8
BLOCK = 512
TILE_CELLS = 1 << 22

RUN = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(word: Column) -> Column:
    """`word` with A-Z in lower case and other letters as they are."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def word_runs(text: Column) -> Column:
    """The words of a text in order: its runs of Latin letters."""
    return F.regexp_extract_all(text, F.lit(RUN), F.lit(0))


def _ends(word: Column) -> Column:
    """What is left of `word` without each part, both as the longer word of a pair and as the shorter."""
    def without_part(longer: Column, shorter: int) -> Column:
        parts = F.least(F.ceil(longer / PART), F.lit(MAX_PARTS)).cast("int")

        def rest(i: Column) -> Column:
            start, end = (F.floor(x * longer / parts).cast("int") for x in (i, i + 1))
            return F.struct(longer.alias("longer"), start.alias("start"), end.alias("end"), F.xxhash64(
                F.left(word, start), F.substring(word, end + 1 - shorter, longer)).alias("rest"))
        return F.transform(F.sequence(F.lit(0), parts - 1), rest)
    return F.concat(without_part(F.length(word), 0), without_part(F.length(word) + 1, 1))


def _code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and where each word starts."""
    lengths = pc.utf8_length(words).to_numpy()
    return (np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32),
            np.concatenate(([0], np.cumsum(lengths))))


def _pairs(block: np.ndarray, opens: np.ndarray, closes: np.ndarray, cells: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of words of one tile, some at a time; words of the same of two blocks are not paired."""
    later = np.repeat(closes, closes - opens) - np.arange(len(block)) - 1
    done = np.concatenate(([0], np.cumsum(later)))
    at = 0
    while at < len(block):
        to = max(at + 1, int(np.searchsorted(done, done[at] + cells, side="right")) - 1)
        first = np.repeat(np.arange(at, to), later[at:to])
        second = first + 1 + np.arange(len(first)) - (done[first] - done[at])
        apart = (block[first] < 0) | (block[first] != block[second])
        yield first[apart], second[apart]
        at = to


def _near_in_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a tile that has near ones there: how many, and the most frequent."""
    for batch in batches:
        longer, start, end = (batch.column(c).to_numpy() for c in ("longer", "start", "end"))
        lists = batch.column("words")
        edges, members = lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten()
        words, counts, block = (members.field(i) for i in range(1, 4)) if len(members) else (None,) * 3
        for length in np.unique(longer):
            tiles = np.flatnonzero(longer == length)
            sizes = edges[tiles + 1] - edges[tiles]
            closes = np.cumsum(sizes)
            opens = closes - sizes
            rows = np.arange(closes[-1]) - np.repeat(opens, sizes) + np.repeat(edges[tiles], sizes)
            some = words.take(pa.array(rows))
            points, begins = _code_points(some)
            own = np.diff(begins)
            place = np.arange(len(points)) - np.repeat(begins[:-1], own)
            word = np.repeat(np.arange(len(own)), own)
            left, right = np.zeros((2, len(own), length), np.uint32)
            left[word, place] = points
            right[word, place + np.repeat(length - own, own)] = points
            first_cell, end_cell = np.repeat(start[tiles], sizes), np.repeat(end[tiles], sizes)
            near, best = np.zeros(len(own), np.int64), np.full(len(own), len(own))
            for a, b in _pairs(block.to_numpy()[rows], opens, closes, max(1, TILE_CELLS // int(length))):
                some_long = np.maximum(own[a], own[b]) == length
                a, b = a[some_long], b[some_long]
                prefix = (left[a] != left[b]).argmax(axis=1)
                suffix = (right[a] != right[b])[:, ::-1].argmax(axis=1)
                found = (prefix + suffix >= length - 1) & (prefix >= first_cell[a]) & (prefix < end_cell[a])
                a, b = a[found], b[found]
                near += np.bincount(a, minlength=len(own)) + np.bincount(b, minlength=len(own))
                np.minimum.at(best, a, b)  # words stand in order of their counts
                np.minimum.at(best, b, a)
            has = np.flatnonzero(near)
            yield pa.record_batch({"word": some.take(pa.array(has)), "n_near": pa.array(near[has]),
                                   "form": some.take(pa.array(best[has])),
                                   "form_n": counts.take(pa.array(rows[best[has]]))})


def _tiles(words: DataFrame) -> DataFrame:
    """Groups of words that may be near, cut into tiles, with the most frequent words first."""
    ends = words.select("word", "n", F.explode(_ends(F.col("word"))).alias("key")).select("key.*", "word", "n")
    key = ["longer", "start", "end", "rest"]
    # Groups over `BLOCK` have at least so many words each, so they are few.
    large = ends.groupBy(key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    block = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(
        F.least(x, F.col("block")).alias("low"), F.greatest(x, F.col("block")).alias("high")))
    alone = F.array(F.struct(F.lit(0).alias("low"), F.lit(0).alias("high")))
    dealt = ends.join(large, key, "left").withColumn("block", F.coalesce(block, F.lit(0))).withColumn(
        "tile", F.explode(F.when(F.col("blocks").isNull(), alone).otherwise(pairs)))
    member = F.struct((-F.col("n")).alias("order"), "word", "n", F.when(F.col("tile.low") == F.col("tile.high"), -1).otherwise(
        F.col("block")).alias("block"))
    return dealt.groupBy(*key, "tile").agg(F.sort_array(F.collect_list(member)).alias("words")).where(
        F.size("words") > 1).select("longer", "start", "end", "words")


def _roots(forms: DataFrame) -> DataFrame:
    """`word` and `root` of each word in `forms` (word, form), which lead upwards and never in a circle."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(words: DataFrame, *, word: str = "word", min_chars: int = 7, min_count: int = 2,
                      ratio: int = 10) -> DataFrame:
    """`word`, `form`, `root`, `n`, `n_near` and `form_n` of each word with `min_chars` characters or more.

    `words` has a row for each occurrence; words with fewer than `min_count` are left out.
    """
    text = column(words, word)
    counted = cut_lineage(words.where(F.length(text) >= min_chars).groupBy(text.alias("word")).agg(
        F.count("*").alias("n")).where(F.col("n") >= min_count))
    schema = "word string, n_near bigint, form string, form_n bigint"
    near = _tiles(counted).mapInArrow(_near_in_tiles, schema).groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best"))
    found = cut_lineage(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), F.when(
            -F.col("best.order") >= ratio * F.col("n"), F.struct("best.form", (-F.col("best.order")).alias("n"))).alias("best")))
    roots = _roots(found.where("best IS NOT NULL").select("word", "best.form"))
    return found.join(roots, "word", "left").select(
        "word", F.col("best.form").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
        F.col("best.n").alias("form_n"))
