"""Find personal data by fixed formats, and more of it by the words that introduce it.

E-mail addresses, IP addresses, card numbers and phone numbers in their usual formats are found by
patterns and checks.  They are the seeds of a second search for identifiers in other formats:

1. The two words before a seed are a lexical pattern.  Other strings with a digit or an at sign are
   candidates, and the words before them are patterns too.  Such strings among the words count as
   one placeholder, so side by side identifiers have patterns too.  Patterns and values form a graph.
2. In each round a pattern scores the mean confidence of the values it introduces, and a value gets
   the best score of the patterns that introduce it.  Seeds keep a confidence of 1.  A pattern
   needs `MIN_SUPPORT` different confident values, so copies of one text prove nothing.
3. Candidates introduced by a pattern that scores `CONFIDENT` or more are added to what was found.

Spans are in code points, end exclusive.  Found seeds are never dropped or changed, and a candidate
that overlaps one is not a candidate.  Null text counts as empty.  Rows may repeat and ids may be
null; each row is searched by itself.

Everything is built-in expressions.  The patterns use possessive quantifiers and start only where a
run of their characters starts, so the time for a text is in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from exportsync.llm.frames import column
from exportsync.session import cut_lineage

MIN_SUPPORT = 3.0
CONFIDENT = 0.6
ROUNDS = 3
# Long arrays are worked through in groups, as adding to an array copies it.
GROUP = 256

KINDS = ("email", "ip", "card", "phone")
LOCAL = "[A-Za-z0-9._%+-]"
FORMATS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
# Words with a digit or an at sign, as many as stand side by side.
IDENTIFIERS = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\s++[^\s0-9@]*+[0-9@]\S*+)*+"
LAST_WORDS = r"(?:(?<!\S)\S++\s++)?(?<!\S)\S++\s*+$"
CANDIDATE = r"(?<!\S)(?=[^\s0-9@]*+[0-9@])\S++(?: [0-9().-]++(?!\S))*+"

SPANS = "array<struct<start: int, end: int, value: string, before: string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` worked out only once, also where `use` needs it for each element of an array."""
    return F.get(F.transform(F.array(value), use), 0)


def _groups(array: Column, of: Callable[[Column], Column]) -> Column:
    """`of` each `GROUP` elements of an array in a row; an empty array is one group."""
    count = F.greatest(F.ceil(F.size(array) / GROUP).cast("int"), F.lit(1))
    return F.transform(F.sequence(F.lit(1), count), lambda i: of(F.slice(array, (i - 1) * GROUP + 1, F.lit(GROUP))))


def _last_words(text: Column) -> Column:
    """The last two words and the space after them, with identifiers side by side as one `0`.

    More text can be added to the result: its last words are those of the whole text.
    """
    return F.regexp_extract(F.regexp_replace(text, IDENTIFIERS, "0"), LAST_WORDS, 0)


def matches(text: Column, pattern: str) -> Column:
    """Every match of `pattern` from left to right: where it is, its text and the words before it."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)

    def add(state: Column, x: Column) -> Column:
        start = state.at + F.length(x.gap)
        end = start + F.length(x.value)
        span = F.struct(start.alias("start"), end.alias("end"), x.value.alias("value"),
                        _last_words(F.concat(state.before, x.gap)).alias("before"))
        return F.struct(end.alias("at"), _last_words(F.concat(state.before, x.gap, x.value)).alias("before"),
                        F.concat(state.spans, F.array(span)).alias("spans"))

    def add_group(state: Column, group: Column) -> Column:
        start = F.struct(state.at.alias("at"), state.before.alias("before"), F.expr(f"CAST(array() AS {SPANS})").alias("spans"))
        return _once(F.aggregate(group, start, add), lambda done: F.struct(
            done.at.alias("at"), done.before.alias("before"), F.concat(state.groups, F.array(done.spans)).alias("groups")))

    pairs = F.zip_with(values, F.slice(between, F.lit(1), F.size(values)),
                       lambda v, b: F.struct(v.alias("value"), b.alias("gap")))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.expr(f"CAST(array() AS array<{SPANS}>)").alias("groups"))
    return F.aggregate(_once(pairs, lambda all: _groups(all, lambda group: group)), start, add_group,
                       lambda state: F.flatten(state.groups))


def _passes_luhn(digits: Column) -> Column:
    """Whether the last digit of a card number fits the others."""
    def worth(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        twice = F.when(i % 2 == 0, digit * 2).otherwise(digit)
        return F.when(twice > 9, twice - 9).otherwise(twice)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda sum, i: sum + worth(i)) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(IP_PARTS)
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _found(kind: str, text: Column) -> Column:
    """Valid matches of one kind; texts without the character it needs are not searched."""
    needed = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    spans = F.filter(matches(text, FORMATS[kind]), lambda x: _is_valid(kind, x.value))
    return F.when(needed.get(kind, text.rlike("[0-9]")), spans).otherwise(F.expr(f"CAST(array() AS {SPANS})"))


def _words_before(before: Column) -> Column:
    """The last two words, in lower case, identifiers as one `#`; empty if there are none."""
    words = F.regexp_replace(_last_words(before), IDENTIFIERS, "#")
    return F.lower(F.trim(F.regexp_replace(words, r"\s+", " ")))


def _overlaps(groups: Column, x: Column) -> Column:
    """Whether `x` overlaps a span of some group; groups that lie elsewhere are passed over."""
    return F.exists(groups, lambda g: (g.start < x.end) & (g.end > x.start) & F.exists(
        g.spans, lambda s: (s.start < x.end) & (s.end > x.start)))


def scan(docs: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """`row`, `id`, the `seeds` of each document (with `kind` and `order`) and its `candidates`."""
    body = F.coalesce(column(docs, text), F.lit(""))
    found = docs.select(F.monotonically_increasing_id().alias("row"), column(docs, id).alias("id"), body.alias("text"))
    found = found.select("*", *[_found(k, F.col("text")).alias(k) for k in KINDS], F.when(
        F.col("text").rlike("[0-9@]"), matches(F.col("text"), CANDIDATE)).alias("strings"))

    def as_seed(kind: str):
        return lambda x: F.struct(x.start.alias("start"), F.lit(KINDS.index(kind)).alias("order"),
                                  F.lit(kind).alias("kind"), x.end.alias("end"), x.value.alias("value"),
                                  _words_before(x.before).alias("pattern"))

    def trimmed(x: Column) -> Column:
        core = F.regexp_replace(x.value, "^[^A-Za-z0-9+(]+", "")
        start = x.end - F.length(core)
        before = F.concat(x.before, F.left(x.value, F.length(x.value) - F.length(core)))
        core = F.regexp_replace(core, "[^A-Za-z0-9]+$", "")
        return F.struct(start.alias("start"), (start + F.length(core)).alias("end"), core.alias("value"),
                        _words_before(before).alias("pattern"))

    seeds = F.array_sort(F.concat(*[F.transform(k, as_seed(k)) for k in KINDS]))
    found = found.select("row", "id", seeds.alias("seeds"), F.transform("strings", trimmed).alias("strings"))
    grouped = _groups(F.col("seeds"), lambda g: F.struct(
        F.array_min(F.transform(g, lambda s: s.start)).alias("start"), F.array_max(F.transform(g, lambda s: s.end)).alias("end"),
        g.alias("spans")))
    free = _once(grouped, lambda groups: F.filter("strings", lambda x: (F.length(x.value) >= 5) & (x.pattern != "") & ~F.coalesce(
        _overlaps(groups, x), F.lit(False))))
    return cut_lineage(found.select("row", "id", "seeds", free.alias("candidates")))


def confident_patterns(found: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """`pattern`, `kind` and `score` of the patterns that introduce personal data."""
    seeds = found.select(F.explode("seeds").alias("x")).where("x.pattern <> ''").select(
        "x.pattern", "x.value", "x.kind")
    others = found.select(F.explode("candidates").alias("x")).select("x.pattern", "x.value")
    edges = cut_lineage(seeds.select("pattern", "value").union(others).distinct())
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("values"))
    known = cut_lineage(seeds.select("value", "kind", F.lit(1.0).alias("confidence")).distinct())
    confidence = known
    for _ in range(rounds):
        patterns = edges.join(confidence, "value").groupBy("pattern", "kind").agg(
            F.sum("confidence").alias("support")).where(F.col("support") >= MIN_SUPPORT)
        patterns = cut_lineage(patterns.join(sizes, "pattern").select(
            "pattern", "kind", (F.col("support") / F.col("values")).alias("score")))
        learnt = edges.join(patterns, "pattern").groupBy("value", "kind").agg(F.max("score").alias("confidence"))
        confidence = known.union(learnt).groupBy("value", "kind").agg(F.max("confidence").alias("confidence"))
    best = F.max(F.struct("score", "kind")).alias("best")
    return patterns.where(F.col("score") >= CONFIDENT).groupBy("pattern").agg(best).select(
        "pattern", "best.kind", "best.score")


def personal_data(docs: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """`id`, `seeds` and `spans` of each document; `spans` also has what the patterns introduce."""
    found = scan(docs, id=id, text=text)
    orders = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    more = found.select("row", F.explode("candidates").alias("x")).select("row", "x.*").join(
        confident_patterns(found), "pattern").groupBy("row").agg(F.collect_list(F.struct(
            "start", orders[F.col("kind")].alias("order"), "kind", "end", "value", "pattern")).alias("more"))
    spans = F.when(F.col("more").isNull(), F.col("seeds")).otherwise(F.array_sort(F.concat("seeds", "more")))
    return found.join(more, "row", "left").select(F.col("id").alias(id), "seeds", spans.alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x.kind == kind)).cast("bigint")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in each document: counts by kind, and where it is."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return personal_data(docs).select(
        "doc_id", *[_count("seeds", kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(span_text(F.col("seeds")), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size("seeds")).cast("bigint").alias("n_introduced"))
