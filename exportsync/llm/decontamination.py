"""Find and remove benchmark passages in training documents.

Both sides are read as lower-cased words.  A benchmark item is known by its windows of
`window` consecutive words; an item with fewer words is one window.  The window hashes are
broadcast and every document is scanned for them.  A hash that is found is verified against
the words themselves, so a hash collision never marks a document.

A broadcast holds about `block_chars` characters of benchmark text, or one longer item.  A larger benchmark is
dealt into blocks of that size, and the documents are scanned once for each block.

Null, empty and wordless texts have no words and no hits.  Items without words match nothing;
items without an id mark words but are not listed.  Repeated documents are judged one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from exportsync.llm.frames import column, free_name
from exportsync.llm.words import Words, bytes_of, slices, words_of
from exportsync.session import cut_lineage

BLOCK_CHARS = 8_000_000

OVERLAP = ("struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, "
           "ranges: array<struct<first: bigint, end: bigint>>, "
           "spans: array<struct<start: bigint, end: bigint>>>")

_ARROW_OVERLAP = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.string())),
    ("ranges", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


@dataclass
class Windows:
    """The windows of one length, ordered by hash."""

    length: int
    hashes: np.ndarray
    first_word: np.ndarray
    sieve: np.ndarray

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Positions in `hashes` of those that occur here."""
        maybe = np.flatnonzero(self.sieve[hashes >> np.uint64(44)])
        at = np.searchsorted(self.hashes, hashes[maybe])
        at[at == len(self.hashes)] = 0
        return maybe[self.hashes[at] == hashes[maybe]]


class ItemIndex:
    """Windows of benchmark items, by hash, with the words to verify them."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int):
        self.ids = ids
        self.words = words_of(*bytes_of(pa.array(texts, pa.string())))
        counts = self.words.counts()
        self.by_length = []
        for length in sorted({min(int(n), window) for n in counts if n}):
            first, hashes = self.words.windows(length)
            if length < window:
                whole = counts[self.words.text[first]] == length
                first, hashes = first[whole], hashes[whole]
            order = np.argsort(hashes, kind="stable")
            sieve = np.zeros(1 << 20, bool)
            sieve[hashes >> np.uint64(44)] = True
            self.by_length.append(Windows(length, hashes[order], first[order], sieve))

    def find(self, found: Words) -> Iterator[tuple[int, int, set[int]]]:
        """First word, length and items of every window of the index that occurs in `found`."""
        for windows in self.by_length:
            first, hashes = found.windows(windows.length)
            for i in windows.candidates(hashes):
                at, value = int(first[i]), hashes[i]
                said = [found.word(at + j) for j in range(windows.length)]
                low, high = np.searchsorted(windows.hashes, value), np.searchsorted(
                    windows.hashes, value, side="right")
                items = {int(self.words.text[w]) for w in windows.first_word[low:high]
                         if all(self.words.word(w + j) == x for j, x in enumerate(said))}
                if items:
                    yield at, windows.length, items


def _runs(hit: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
    return [(int(a), int(b)) for a, b in zip(edges[::2], edges[1::2])]


def _code_points(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Code points before each byte position of one text."""
    return np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[positions]


def _overlaps(index: ItemIndex, texts: pa.Array, earlier: list[dict | None]) -> list[dict]:
    """Overlap of each text with the items of `index`, added to what earlier blocks found."""
    out = []
    for start, end, found in slices(texts):
        counts = found.counts()
        begins = np.concatenate(([0], np.cumsum(counts)))
        hit, items = np.zeros(len(found.hashes), bool), {}
        for at, length, of in index.find(found):
            hit[at:at + length] = True
            items.setdefault(int(found.text[at]), set()).update(of)
        for row in range(end - start):
            before = earlier[start + row] or {"item_ids": [], "ranges": []}
            mine = hit[begins[row]:begins[row + 1]]
            for x in before["ranges"]:
                mine[x["first"]:x["end"]] = True
            runs = _runs(mine) if mine.any() else []
            spans = []
            if runs:
                low = found.offsets[row]
                at = np.array([(found.starts[begins[row] + a], found.ends[begins[row] + b - 1])
                               for a, b in runs]) - low
                spans = _code_points(found.data[low:found.offsets[row + 1]], at).tolist()
            ids = {index.ids[i] for i in items.get(row, ())} - {None}
            out.append({"n_words": int(counts[row]), "n_hit": int(mine.sum()),
                        "item_ids": sorted(ids.union(before["item_ids"])),
                        "ranges": [{"first": a, "end": b} for a, b in runs],
                        "spans": [{"start": a, "end": b} for a, b in spans]})
    return out


def _scanner(index, text: str, overlap: str, returned: list[str]) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            earlier = batch.column(overlap).to_pylist()
            found = pa.array(_overlaps(index.value, batch.column(text), earlier), _ARROW_OVERLAP)
            yield batch.set_column(batch.schema.get_field_index(overlap), overlap, found
                                   ).select(returned)
    return scan


def _item_blocks(items: DataFrame, item_id: str, text: str, block_chars: int) -> Iterator[list]:
    items = items.select(column(items, item_id).cast("string").alias("id"),
                         column(items, text).alias("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // block_chars
    for block in range(blocks):
        yield items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()


def with_overlap(docs: DataFrame, items: DataFrame, name: str, *, text: str = "text",
                 item_id: str = "item_id", item_text: str = "text", window: int = 10,
                 block_chars: int = BLOCK_CHARS, keep_text: bool = True) -> DataFrame:
    """`docs` with a column `name` that tells how each text overlaps the benchmark.

    It holds the text's number of words, how many of them lie in an occurring window, the ids
    of the items with occurring windows, and the hit passages both as word ranges and as
    `spans` of code points (end exclusive).  Without `keep_text`, the text is left out.
    """
    spark = docs.sparkSession
    out = docs.withColumn(name, F.lit(None).cast(OVERLAP))
    for n, rows in enumerate(_item_blocks(items, item_id, item_text, block_chars)):
        index = spark.sparkContext.broadcast(
            ItemIndex([r.id for r in rows], [r.text for r in rows], window))
        out = (cut_lineage(out) if n else out).mapInArrow(
            _scanner(index, text, name, out.columns), out.schema)
    return out if keep_text else out.drop(text)


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents, unchanged, in which no benchmark passage occurs."""
    name = free_name(docs, "overlap")
    return with_overlap(docs, items, name, **options).where(F.col(name).n_hit == 0).drop(name)


def cut_passages(docs: DataFrame, items: DataFrame, *, text: str = "text", **options) -> DataFrame:
    """All documents, with the benchmark passages cut out of their texts."""
    name = free_name(docs, "overlap")
    found = with_overlap(docs, items, name, text=text, **options)
    spans, body = F.col(name).spans, column(docs, text)
    starts = F.concat(F.array(F.lit(0).cast("bigint")), spans.end)
    ends = F.concat(spans.start, F.array(F.length(body).cast("bigint")))
    kept = F.zip_with(starts, ends, lambda a, b: F.substring(
        body, (a + 1).cast("int"), (b - a).cast("int")))
    return found.withColumn(text, F.when(F.size(spans) > 0, F.array_join(kept, "")).otherwise(body)
                            ).select(*[column(docs, c) for c in docs.columns])


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of benchmark passages of ten words or more."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = with_overlap(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), "overlap")
    return found.select(
        "doc_id", "overlap.n_words", "overlap.n_hit",
        F.size("overlap.item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"), "overlap.spans")
