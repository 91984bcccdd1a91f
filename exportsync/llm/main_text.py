"""Extract the main text of web pages, without what surrounds it.

Where the markup says what a part of the page is, it decides: the text is that of `article` and
`main` elements, without menus, asides, forms, adverts, notices, reader comments and the like.
Pages without such elements give the text of the whole page without those.

Every page is then compared with the others of its host.  A run of `RUN` tokens that occurs on
`PAGES` pages of different content is boilerplate, and the tokens it covers are removed.  What is
left of each block is kept.  Pages with main elements count what stands around those, other than
links and what the main text has as well, and it must stand around at least half of them: so a
notice is also found inside an article, while titles and sentences that several articles share, or
that a few adverts quote, stay.  Pages without them count their whole text.  Runs are counted by
host and hash, so no task holds a whole host.

Character references are decoded, white space within a block becomes one space, and blocks are
joined by line breaks in page order.  Null and empty pages have an empty text.  Pages without a
host in their address are compared with each other.  Repeated rows are extracted one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from exportsync.llm.frames import column, free_name
from exportsync.session import cut_lineage

RUN, PAGES = 8, 3
# At most so many runs, those with the largest shares of all repeats, are broadcast.
FREQUENT = 10_000
# Numbers of 64 bits that tell which runs may be boilerplate.
CELLS = 1 << 18

MAIN = {"article", "main"}
LEFT_OUT = {"head", "nav", "footer", "aside", "form", "script", "style", "noscript", "template",
            "iframe", "svg", "button", "select", "textarea", "dialog"}
# What is no text around the main one: parts that are not shown, controls, and links, which name other pages.
NOT_AROUND = {"head", "script", "style", "noscript", "template", "iframe", "svg", "button", "select", "textarea", "a"}
LEFT_OUT_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs",
                  "comment", "comments", "consent", "cookie", "cookies", "footer", "menu", "nav", "navbar",
                  "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sidebar",
                  "sponsored", "subscribe"}
# Words that may stand beside those in a compound name: "related-posts" is left out, "share-price" is not.
LAYOUT_NAMES = {"area", "articles", "bar", "block", "box", "button", "buttons", "container", "form", "icons", "item",
                "items", "left", "links", "list", "posts", "right", "section", "signup", "slot", "text", "top",
                "unit", "widget", "wrapper"}
LEFT_OUT_ROLES = {"alert", "banner", "complementary", "contentinfo", "dialog", "navigation", "search"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
SCOPES = MAIN | LEFT_OUT | {"body", "div", "header", "html", "section", "table", "td", "th", "ul", "ol"}


def names_surroundings(name: str) -> bool:
    """Whether a class name or id stands for something around the main text, in all of its parts."""
    parts = {x for x in name.split("-") if x.isalpha()}
    return bool(parts & LEFT_OUT_NAMES) and parts <= LEFT_OUT_NAMES | LAYOUT_NAMES


class _Blocks(HTMLParser):
    """The text blocks of a page: those of its main elements, or all that are not left out.

    `marked` tells whether a main element was met that is not left out, and `around` has the other text.
    """

    def __init__(self, anywhere: bool):
        super().__init__(convert_charrefs=True)
        self.anywhere = anywhere
        self.marked = False
        # tag, whether in a main element, whether left out, whether no text around the main one
        self.open: list[tuple[str, bool, bool, bool]] = []
        self.blocks: list[str] = []
        self.text: list[str] = []
        self.around: list[str] = []

    def _end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.blocks.append(text)
        self.text = []
        self.around.append(" ")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
        if tag in VOID:
            return
        _, main, out, skipped = self.open[-1] if self.open else ("", False, False, False)
        named = dict(attrs)
        names = f"{named.get('class') or ''} {named.get('id') or ''}".lower().replace("_", "-").split()
        out = (out or tag in LEFT_OUT or (tag == "header" and not main)
               or (named.get("role") or "").lower() in LEFT_OUT_ROLES
               or (tag not in MAIN | {"body", "html"} and any(map(names_surroundings, names))))
        self.marked |= tag in MAIN and not out
        self.open.append((tag, main or tag in MAIN, out, skipped or tag in NOT_AROUND))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if self.open[i][0] in SCOPES and tag not in SCOPES:
                return  # a stray end tag does not close what is around it

    def handle_data(self, data: str) -> None:
        _, main, out, skipped = self.open[-1] if self.open else ("", False, False, False)
        if not out and (main or self.anywhere):
            self.text.append(data)
        elif not skipped:
            self.around.append(data)


def blocks_of(html: str | None) -> tuple[list[str], list[str] | None]:
    """Text blocks of one page, and the tokens around its main elements, None if it has none."""
    for anywhere in (False, True):
        parser = _Blocks(anywhere)
        parser.feed(html or "")
        parser.close()
        parser._end_block()
        if parser.marked:
            break
    return parser.blocks, "".join(parser.around).split() if parser.marked else None


def runs_of(tokens: list[str]) -> np.ndarray:
    """Hash of each run of `RUN` tokens, by its first token."""
    if len(tokens) < RUN:
        return np.zeros(0, np.int64)
    hashes = pd.util.hash_array(np.array(tokens, object), categorize=False)
    runs = np.zeros(len(tokens) - RUN + 1, np.uint64)
    for i in range(RUN):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(runs)]
    return (runs ^ (runs >> np.uint64(32))).view(np.int64)


def tokens_of(blocks: list[str]) -> list[str]:
    return " ".join(blocks).split(" ")


def counted_runs(blocks: list[str], around: list[str] | None) -> np.ndarray:
    """The runs by which a page tells what is boilerplate on its host."""
    if around is None:
        return runs_of(tokens_of(blocks))
    text, runs = f" {' '.join(blocks)} ", runs_of(around)
    return runs[[f" {' '.join(around[i:i + RUN])} " not in text for i in range(len(runs))]] if len(runs) else runs


def _parse(html: str, blocks: str, marked: str, runs: str) -> Callable:
    """Put the blocks in place of the html, whether the page has main elements, and the runs it counts."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks_of(x.as_py()) for x in batch.column(html)]
            yield batch.drop_columns([html]).append_column(
                blocks, pa.array([b for b, _ in found], pa.list_(pa.string()))).append_column(
                marked, pa.array([around is not None for _, around in found], pa.bool_())).append_column(
                runs, pa.array([counted_runs(*x) for x in found], pa.list_(pa.int64())))
    return parse


def _compare(blocks: str, runs: str, cells: np.ndarray) -> Callable:
    """Add the places and hashes of the runs that may be boilerplate, null where a page has none."""
    def possible(page: list[str]) -> list[dict[str, int]] | None:
        found = runs_of(tokens_of(page))
        places = np.flatnonzero(cells[(found >> 6) & (CELLS - 1)] >> (found & 63) & 1)
        return [{"place": int(i), "run": int(found[i])} for i in places] or None

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(runs, pa.array([possible(x.as_py()) for x in batch.column(blocks)], pa.list_(
                pa.struct([("place", pa.int32()), ("run", pa.int64())]))))
    return compare


def without_runs(blocks: list[str], places: list[int] | None) -> str:
    """The text of a page without the runs that start at `places`."""
    words = [block.split(" ") for block in blocks]
    starts = np.array(places or [], np.int64)
    covered = np.zeros(sum(map(len, words)) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + RUN, -1)
    repeated = iter((np.cumsum(covered) > 0).tolist())
    return "\n".join(filter(None, (" ".join([w for w in block if not next(repeated)]) for block in words)))


def _cut(blocks: str, places: str, name: str) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [without_runs(b.as_py(), p.as_py()) for b, p in zip(batch.column(blocks), batch.column(places))]
            yield batch.drop_columns([blocks, places]).append_column(name, pa.array(texts, pa.string()))
    return cut


def boilerplate(pages: DataFrame) -> DataFrame:
    """`host`, `run` and number `n` of the runs that are boilerplate.

    `pages` has `host` (`marked` and `name`), `content` and `runs`.
    """
    hosts = pages.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("all"))
    contents = pages.where(F.size("runs") > 0).groupBy("host", "content").agg(
        F.min("runs").alias("runs"), F.count("*").alias("n"))
    often = contents.select("host", "n", F.explode(F.array_distinct("runs")).alias("run")).groupBy(
        "host", "run").agg(F.count("*").alias("contents"), F.sum("n").alias("n")).where(F.col("contents") >= PAGES)
    return cut_lineage(often.join(hosts, "host").where(
        ~F.col("host.marked") | (F.col("contents") * 2 >= F.col("all"))).select("host", "run", "n"))


def cells_of(often: DataFrame) -> np.ndarray:
    """A bit for each run in `often`, by its hash; other runs may share it."""
    found = often.groupBy(F.shiftright("run", 6).bitwiseAND(CELLS - 1).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(run & 63))")).alias("bits")).toArrow()
    cells = np.zeros(CELLS, np.int64)
    cells[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return cells


def places_of(pages: DataFrame, often: DataFrame) -> DataFrame:
    """`row` and `places` of the runs of `pages` (`row`, `host`, `runs`) that are in `often`."""
    # Runs with over 1 / FREQUENT of all repeats are at most FREQUENT; their rows stay where they are.
    repeats = often.agg(F.sum("n")).first()[0] or 0
    frequent = F.broadcast(often.where(F.col("n") * FREQUENT > repeats).select("host", "run"))
    runs = pages.select("row", "host", F.inline("runs"))
    others = runs.join(frequent, ["host", "run"], "left_anti").join(often, ["host", "run"], "left_semi")
    return runs.join(frequent, ["host", "run"], "left_semi").unionByName(others).groupBy("row").agg(
        F.collect_list("place").alias("places"))


def with_main_text(pages: DataFrame, name: str, *, url: str = "url", html: str = "html") -> DataFrame:
    """`pages` with the main text in column `name` in place of the html."""
    row, blocks, marked, runs, places = (free_name(pages, x) for x in ("row", "blocks", "marked", "runs", "places"))
    given = pages.withColumn(row, F.monotonically_increasing_id())
    kept = [f for f in given.schema if f.name != html]
    found = [T.StructField(blocks, T.ArrayType(T.StringType())), T.StructField(marked, T.BooleanType())]
    parsed = cut_lineage(given.mapInArrow(_parse(html, blocks, marked, runs), T.StructType(
        kept + found + [T.StructField(runs, T.ArrayType(T.LongType()))])))
    columns = [column(pages, f.name) for f in kept if f.name != row]

    # Pages with and without main elements count different text, so they are compared apart.
    host = F.struct(F.col(marked).alias("marked"), F.coalesce(F.lower(F.regexp_extract(
        column(pages, url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit("")).alias("name")).alias("host")
    often = boilerplate(parsed.select(host, F.xxhash64(F.array_join(blocks, " ")).alias("content"),
                                      F.col(runs).alias("runs")))
    compared = parsed.drop(runs).mapInArrow(_compare(blocks, runs, cells_of(often)), T.StructType(
        kept + found + [T.StructField(runs, T.ArrayType(T.StructType([
            T.StructField("place", T.IntegerType()), T.StructField("run", T.LongType())])))]))
    clean = compared.where(F.col(runs).isNull()).select(*columns, F.array_join(blocks, "\n").alias(name))
    others = cut_lineage(compared.where(F.col(runs).isNotNull()))
    repeated = places_of(others.select(F.col(row).alias("row"), host, F.col(runs).alias("runs")),
                         often).withColumnsRenamed({"row": row, "places": places})
    schema = T.StructType([f for f in kept if f.name != row] + [T.StructField(name, T.StringType())])
    return clean.union(others.join(repeated, row, "left").select(*columns, blocks, places).mapInArrow(
        _cut(blocks, places, name), schema))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page, empty where it has none."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages, "text").withColumn("n_chars", F.length("text").cast("bigint"))
