"""Remove lines and long passages that repeat across a corpus, keeping their first occurrence.

Text is compared by its lower-cased words, so case, punctuation and spacing don't matter.  A line
of `min_words` words or more is kept in the document with the smallest id that has it, at its
first place there, and cut from all others.  Shorter lines (headings, greetings, licence notes) are
set phrases that documents share by right; alone, they stay.

So that a passage is also found inside lines that differ around it, or wrapped into short lines,
the words of a document are also compared by runs of `PASSAGE` words, whatever lines they are on.
Runs start where the hash of two words is the smallest among its neighbours, so the same passage has
runs at the same places wherever it stands, and at the start and end of each line and document, so
whole repeated lines and documents are cut whole.  Then every run of `PASSAGE` words across an end
of what was found, in the document or at the first place, is compared too, up to the passage's real
ends.  So every repeated passage of more than 50 words is cut whole.

Each run is compared over the whole corpus with its first place only.  Runs that many documents share
are looked up where they are, so one that a third of all documents have costs no more than others.

Null text has no lines and stays null.  Ids may be null or repeat: documents are told apart by id
and text, null ids come last, and rows equal in both are one document, treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from exportsync.llm.frames import column, free_name
from exportsync.llm.words import Words, mix, slices
from exportsync.session import cut_lineage, stored

MIN_WORDS = 16
PASSAGE = 25
# At most so many runs, those with the largest shares of all runs among them, are broadcast.
FREQUENT = 10_000


def _sliding(of: np.ufunc, values: np.ndarray, n: int) -> np.ndarray:
    """`of` (minimum or maximum) over each `n` values in a row."""
    have = 1
    while have < n:
        step = min(have, n - have)
        values = of(values[:-step], values[step:])
        have += step
    return values


def _cuts(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each word's hash is the smallest of some `PASSAGE` words in a row in its text."""
    if len(hashes) < PASSAGE:
        return np.zeros(len(hashes), bool)
    pairs = mix(hashes + np.append(mix(hashes[1:]), np.uint64(0)))
    least = _sliding(np.minimum, pairs, PASSAGE)
    least[text[:len(least)] != text[PASSAGE - 1:]] = 0
    edge = np.zeros(PASSAGE - 1, np.uint64)
    return _sliding(np.maximum, np.concatenate((edge, least, edge)), PASSAGE) == pairs


def _parts(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each part (line or text) and the word after its last; `part` numbers them by word."""
    opens = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
    return opens, np.append(opens[1:], len(part))


def _lines(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where lines start and end in the bytes, and the line of each word."""
    edges = np.unique(np.concatenate((found.offsets, np.flatnonzero(found.data == 10) + 1)))
    return edges, np.searchsorted(edges, found.starts, side="right") - 1


def _points(found: Words) -> np.ndarray:
    """Code points before each byte."""
    return np.concatenate(([0], np.cumsum((found.data & 0xC0) != 0x80)))


def _places(found: Words, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, start and end (code points) of runs from word `first` to before word `last`."""
    edges, line = _lines(found)
    opens, closes = _parts(line)
    start = np.where(np.isin(first, opens), edges[line[first]], found.starts[first])
    end = np.where(np.isin(last, closes), edges[line[last - 1] + 1], found.starts[np.minimum(last, len(line) - 1)])
    points, text = _points(found), found.text[first]
    begin = points[found.offsets[text]]
    return text, points[start] - begin, points[end] - begin


def _runs(found: Words, min_words: int) -> tuple[np.ndarray, ...]:
    """Text, start, end (code points) and hash of each run of words to compare.

    The runs of a line or text cover it, line breaks included.
    """
    if not len(found.starts):
        return (np.empty(0, np.int64),) * 4
    size = max(PASSAGE, min_words)
    line = _lines(found)[1]
    opens, closes = _parts(found.text)
    inner = np.flatnonzero(_cuts(found.hashes, found.text))
    long, short = [inner[inner + size <= np.repeat(closes, closes - opens)[inner]]], []
    for part in (line, found.text):
        opens, closes = _parts(part)
        words = closes - opens
        long += [opens[words >= size], closes[words >= size] - size]
        place = (np.arange(len(part)) - np.repeat(opens, words)).astype(np.uint64)
        whole = np.add.reduceat(mix(found.hashes ^ mix(place + np.uint64(1))), opens)
        few = (words >= min_words) & (words < size)
        short.append((opens[few], closes[few], whole[few]))
    first = np.unique(np.concatenate(long))
    at, hashes = found.windows(size)
    hashes = hashes[np.searchsorted(at, first)]
    opening, closing, whole = map(np.concatenate, zip(*short))
    once = np.unique(np.stack((opening, closing)), axis=1, return_index=True)[1]  # a text may be one line

    return (*_places(found, np.concatenate((first, opening[once])), np.concatenate((first + size, closing[once]))),
            np.concatenate((hashes, whole[once])).view(np.int64))


def _runs_across(found: Words, marks: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """As `_runs`, for each run with words on both sides of a mark (a code point counted over all texts)."""
    size = max(PASSAGE, min_words)
    at, hashes = found.windows(size)
    word = np.searchsorted(_points(found)[found.starts], marks)
    first = np.unique(word[:, None] - np.arange(1, size))
    among = np.flatnonzero(np.isin(at, first))
    if not len(among):
        return (np.empty(0, np.int64),) * 4
    return *_places(found, at[among], at[among] + size), hashes[among].view(np.int64)


def _emit_runs(min_words: int, marked: bool = False):
    """Runs of all texts, or only those across the `marks` of each."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, found in slices(batch.column("text")):
                if marked:
                    marks = batch.column("marks").slice(start, end - start)
                    begin = _points(found)[found.offsets[pa.compute.list_parent_indices(marks).to_numpy()]]
                    text, *rest = _runs_across(found, marks.flatten().to_numpy() + begin, min_words)
                else:
                    text, *rest = _runs(found, min_words)
                rows = batch.select(["id", "row"]).take(pa.array(text + start))
                yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, rest)],
                                                 ["id", "row", "start", "end", "run"])
    return emit


def _row(docs: DataFrame, id: str, text: str) -> Column:
    """Digest that tells documents apart by id and text."""
    return F.unhex(F.md5(F.concat_ws("\n", column(docs, id).cast("string"), column(docs, text))))


def _later_places(runs: DataFrame) -> DataFrame:
    """`row`, `start` and `end` of each run that has an earlier place, and that `first` place.

    Rows of frequent runs stay where they are; all others are shuffled once, to meet their run's other places.
    """
    # At most FREQUENT runs, with all among them that have over 1 / FREQUENT of the rows.
    frequent = runs.freqItems(["run"], 1 / FREQUENT).select(F.explode("run_freqItems").alias("run"))
    firsts = F.broadcast(cut_lineage(runs.join(F.broadcast(frequent), "run").groupBy("run").agg(
        F.min(F.struct(F.isnull("id").alias("last"), "id", "row", "start", "end")).alias("first")).select(
        "run", F.struct("first.row", "first.start", "first.end").alias("first"))))
    in_order = Window.partitionBy("run").orderBy(F.col("id").asc_nulls_last(), "row", "start", "end")
    placed = runs.join(firsts, "run").unionByName(runs.join(firsts.select("run"), "run", "left_anti").withColumn(
        "first", F.struct(*[F.first(c).over(in_order).alias(c) for c in ("row", "start", "end")])))
    # A run that overlaps its own first place, as in one word repeated, is part of what is kept.
    later = (F.col("row") != F.col("first.row")) | (F.col("start") >= F.col("first.end"))
    return placed.where(later).select("row", "start", "end", "first")


def _joined(places: DataFrame) -> DataFrame:
    """`row`, and the `opening` and `closing` run of each span that its runs form."""
    found = places.groupBy("row").agg(F.collect_set(F.struct("start", "end", "first")).alias("found"))
    # A run may lie inside another; with starts and ends each in order, what they cover is the same.
    found = found.select("row", F.array_sort("found").alias("starts"), F.array_sort(F.transform(
        "found", lambda x: F.struct(x.end.alias("end"), x["first"].alias("first")))).alias("ends"))
    # Runs that touch form one span, from a run with none before it to one with none after it.
    return found.select(
        "row", F.filter("starts", lambda x, i: (i == 0) | (F.get("ends", i - 1).end < x.start)).alias("opening"),
        F.filter("ends", lambda x, i: (i == F.size("ends") - 1) | (F.get("starts", i + 1).start > x.end)).alias("closing"))


def repeated_spans(docs: DataFrame, *, id: str = "doc_id", text: str = "text",
                   min_words: int = MIN_WORDS) -> DataFrame:
    """`row` (digest of id and text) and `spans` of the repeated text, for documents that have any."""
    rows = docs.select(column(docs, id).alias("id"), _row(docs, id, text).alias("row"),
                       column(docs, text).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, row binary, start bigint, end bigint, run bigint"
    found = cut_lineage(_joined(_later_places(stored(rows.mapInArrow(_emit_runs(min_words), schema), "runs"))))

    opening, closing = (found.select("row", F.explode(c).alias("x")) for c in ("opening", "closing"))
    marks = opening.selectExpr("row", "x.start AS mark").union(opening.selectExpr("x.first.row", "x.first.start")).union(
        closing.selectExpr("row", "x.end")).union(closing.selectExpr("x.first.row", "x.first.end"))
    marks = marks.groupBy("row").agg(F.collect_set("mark").alias("marks"))
    ends = _later_places(stored(rows.join(marks, "row").select("id", "row", "text", "marks").mapInArrow(
        _emit_runs(min_words, marked=True), schema), "runs"))

    spans = found.select("row", F.explode(F.arrays_zip("opening", "closing")).alias("x")).selectExpr(
        "row", "x.opening.start", "x.closing.end", "x.opening.first")
    return _joined(spans.unionByName(ends)).select("row", F.zip_with("opening", "closing", lambda a, b: F.struct(
        a.start.alias("start"), b.end.alias("end"))).alias("spans"))


def without_repeated_lines(docs: DataFrame, name: str = "removed", *, id: str = "doc_id", text: str = "text",
                           min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` with the repeated lines and passages cut from the text, and in column `name` where they were.

    The spans are code points of the given text, end exclusive, in order.
    """
    row, spans = free_name(docs, "row"), free_name(docs, "spans")
    found = repeated_spans(docs, id=id, text=text, min_words=min_words).withColumnsRenamed(
        {"row": row, "spans": spans})
    body, cut = column(docs, text), F.coalesce(F.col(spans), F.expr("CAST(array() AS array<struct<"
                                                                    "start: bigint, end: bigint>>)"))
    starts = F.concat(F.array(F.lit(0).cast("bigint")), F.transform(cut, lambda x: x.end))
    ends = F.concat(F.transform(cut, lambda x: x.start), F.array(F.length(body).cast("bigint")))
    kept = F.zip_with(starts, ends, lambda a, b: F.substring(body, (a + 1).cast("int"), (b - a).cast("int")))
    return docs.withColumn(row, _row(docs, id, text)).join(found, row, "left").select(
        *[(F.when(F.size(cut) > 0, F.array_join(kept, "")).otherwise(body).alias(c) if c == text
           else column(docs, c)) for c in docs.columns], cut.alias(free_name(docs, name)))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the long lines and passages that an earlier document has."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs).withColumn("n_removed", F.size("removed").cast("bigint"))
