"""Operators on pages, conversations, vectors, sources and shards.  All rows are made up for the tests."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from exportsync.llm import chat, main_text, mixing, nearest, sharding


def test_conversations_are_read_back_exactly(spark):
    texts = ["</s>[INST] ok [/INST]", "\\", "<|im_end|><|im_sep|>", "<<|im_end|>", "a\\<|im_start|>\\\\", "", None,
             "[INST[INST]]", "é\n" * 2000]
    rows = [(c, i, role, random.Random(c * 10 + i).choice(texts), 1) for c in range(40)
            for i, role in enumerate(("system", "user", "assistant", "user", "assistant"))]
    rows += [(90, 0, "assistant", "x", 1), (90, 1, None, None, 1), (None, None, "user", "y", 1), (91, 0, "<|im_sep|>", "z", 1)]
    rows += [(92, 0, "user", "twice", 1)] * 2
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments int")
    made = chat.format_conversations(turns)
    got = {r.conv_id: r for r in made.select("conv_id", "wrong_turn", chat.turns_of(chat.formatted(F.col("segments"))).alias(
        "turns"), chat.loss_text(F.col("segments")).alias("loss"), chat.formatted(F.col("segments")).alias("all")).collect()}
    for c in {r[0] for r in rows}:
        said = [(r[2] or "", r[3] or "") for r in rows if r[0] == c]
        assert [tuple(t) for t in got[c].turns] == said
        assert got[c].loss == "".join(t for role, t in said if role == "assistant")
        assert got[c].all.count("<|im_end|>") == len(said) and "[INST]" not in got[c].all
    assert [got[c].wrong_turn for c in (0, 90, 91, 92, None)] == [None, 0, 0, 1, None]
    assert chat.format_conversations(turns.limit(0)).count() == 0
    with pytest.raises(ValueError):
        chat.ChatTemplate(start="<a<", middle="<b")


def test_main_text_of_marked_and_plain_pages(spark):
    marked = ("<title>t</title><nav>menu</nav><div class='cookie-notice'>accept</div><article><header><h1>A &amp;  B</h1>"
              "</header><p>one<b>two</b>&nbsp; three<script>if (a</b) '</article>'</script><div id=comments>me too</div>"
              "<form>name</form><p>four</article><footer>f</footer>")
    menu = "<div>home news sport weather music films books about us</div>"
    pages = [(1, "http://a.example/1", marked, "x"), (2, None, None, "x"), (3, "bad", "", "x"), (3, "bad", "", "x")]
    pages += [(10 + i, "http://b.example/" + str(i), f"<body>{menu}<p>{i} is number {i}</p>", "x") for i in range(5)]
    pages += [(20 + i, "http://c.example/same", "<p>the same long page text is on every one of these</p>", "x") for i in range(4)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, part string")
    out = main_text.with_main_text(frame, "text").collect()
    got = {r.page_id: r.text for r in out}
    assert len(out) == len(pages)
    assert got[1] == "A & B\nonetwo three\nfour" and got[2] == got[3] == ""
    assert [got[10 + i] for i in range(5)] == [f"{i} is number {i}" for i in range(5)]
    assert got[20] == "the same long page text is on every one of these"
    assert main_text.with_main_text(frame.limit(0), "text").count() == 0


def test_main_elements_in_comments_and_scripts_do_not_mark_a_page(spark):
    pages = ["<!-- <article> --><p>one story", "<script>x = '<main>'</script><p>two stories", "<template><article>x</article></template><p>three"]
    frame = spark.createDataFrame([(i, "http://a.example/", x) for i, x in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.with_main_text(frame, "text").collect()}
    assert got == {0: "one story", 1: "two stories", 2: "three"}


def test_only_names_that_wholly_mean_surroundings_are_left_out(spark):
    kept = ["share-price", "notice-period", "banner_of_arms", "menu-of-the-day", "ad4free"]
    left = ["share-buttons", "related_posts", "Comment-List", "ad-300x250", "cookie-notice", "x sidebar"]
    html = "<article>" + "".join(f"<div class='{x}'>{x}</div>" for x in kept + left) + "</article>"
    frame = spark.createDataFrame([(1, "http://a.example/", html)], "page_id long, url string, html string")
    assert main_text.with_main_text(frame, "text").first().text == "\n".join(kept)


def test_boilerplate_on_few_pages_of_a_large_host(spark):
    notice = "<div>this notice stands on a few pages of the large host only</div>"
    frame = spark.range(3000).select(F.col("id").alias("page_id"), F.lit("http://a.example/").alias("url"), F.concat(
        F.when(F.col("id") % 600 == 0, notice).otherwise(""), F.lit("<p>"), F.col("id"), F.lit(" is a page")).alias("html"))
    got = {r.page_id: r.text for r in main_text.with_main_text(frame, "text").collect()}
    assert got == {i: f"{i} is a page" for i in range(3000)}


def test_boilerplate_inside_articles(spark):
    notice, opening = "we and our partners store data on your device", "all of these reports begin with the same words"
    pages = [f"<article><p>{opening}<p>story {i}</article><footer>{notice}</footer>" for i in range(4)]
    pages += [f"<article><p>{opening}<p>{notice}<p>story 4</article>"]
    # Neither a quote of the article beside it nor one on a few other pages makes it boilerplate.
    pages += [f"<article><p>{opening}<p>story {i}</article><aside>{opening}</aside><footer>{notice}</footer>" for i in range(5, 8)]
    title = "a long title that three other pages have in adverts"
    pages += [f"<article><h1>{title}</h1></article>"]
    pages += [f"<article><p>{opening}<p>story {i}</article><div class=ad>{title}</div>" for i in range(9, 12)]
    frame = spark.createDataFrame([(i, "http://a.example/", x) for i, x in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.with_main_text(frame, "text").collect()}
    assert got == {i: title if i == 8 else f"{opening}\nstory {i}" for i in range(12)}


def test_nearest_matches_all_products(spark, monkeypatch):
    r = random.Random(1)
    rows = [(i, [r.gauss(0, 1) * 10 ** r.randint(-2, 2) for _ in range(8)]) for i in range(150)]
    rows += [(200 + i, rows[3][1]) for i in range(25)] + [(300, [1.0, 2.0]), (310, [3.0, -1.0])]
    odd = [(400, None), (410, []), (420, [0.0] * 8), (430, [math.nan] * 8), (440, [None] + [1.0] * 7),
           (450, [math.inf] * 8), (None, [1.0] * 8)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5)
    found = nearest.nearest(frame, F.col("vec_id") % 10 == 0, 6).orderBy("query_id", "rank").collect()
    want = []
    for q, a in rows:
        if q % 10 == 0:
            near = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q and len(a) == len(b))
            want += [(q, k + 1, -s) for k, (s, i) in enumerate(near[:6])]
    want.sort()
    assert [(r.query_id, r["rank"]) for r in found] == [w[:2] for w in want]
    assert all(math.isclose(r.score, w[2], rel_tol=1e-9, abs_tol=1e-9) for r, w in zip(found, want))
    assert nearest.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_nearest_of_long_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_BYTES", 1 << 17)  # many blocks and groups
    vectors = np.random.default_rng(2).normal(1, 1e-3, size=(300, 3000))
    frame = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = nearest.nearest(frame, F.col("vec_id") % 50 == 0, 5).orderBy("query_id", "rank").collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert [r.vec_id for r in found] == [int(i) for q in range(0, 300, 50) for i in np.argsort(-scores[q])[:5]]


def test_mixing_meets_targets(spark):
    r = random.Random(3)
    rows = [(i, s, "w " * r.choice([1, 5, 40, 300]), 1) for i in range(900) for s in [r.choice(["a", "b", "b", "b", "c", None])]]
    rows += [(0, "b", "w w", 1)] * 2 + [(None, "a", "x", 1), (901, "d", None, 1), (902, "a", " \t", 1), (903, "é", "tiny one", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copies int")
    size, taken = {}, {}
    for _, s, text, _ in rows:
        size[s] = size.get(s, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    order = sorted((s for s in size if s is not None), key=str.encode) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full = set()
    while True:
        left = sum(size.values()) - sum(3 * size[s] for s in full)
        target = {s: 3 * size[s] if s in full else left * weight[s] / sum(weight[x] for x in order if x not in full)
                  for s in order}
        if not (over := {s for s in order if target[s] > 3 * size[s] + 1e-9}):
            break
        full |= over
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    out = mixed.collect()
    for x in out:
        taken[x.source] = taken.get(x.source, 0) + len((x.text or "").split())
    # Within half of a short document, or of the only one.
    assert all(abs(taken.get(s, 0) - target[s]) <= 3 for s in order), (taken, target)
    assert sorted(map(str, out)) == sorted(map(str, mixing.mix(docs.repartition(7)).collect()))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_shards_move_only_to_the_new_one(spark):
    docs = spark.range(4000).selectExpr("IF(id < 3, NULL, id) AS doc_id", "id AS shard", "'x' AS part")
    weights = [1.0, 2.0, 1.0]
    out = sharding.with_shard(docs, "more", weights=weights + [4.0]).transform(
        lambda d: sharding.with_shard(d, "shard", weights=weights))
    assert out.columns == ["doc_id", "shard", "part", "more", "_shard"]
    assert out.where("more <> _shard AND more <> 3").count() == 0
    counts = {r._shard: r["count"] for r in out.groupBy("_shard").count().collect()}
    assert all(abs(counts[i] / 4000 - w / 4) < 0.03 for i, w in enumerate(weights))
    slots = sharding.with_slots(out.select("doc_id", F.col("_shard").alias("s")), "s", ["doc_id"]).collect()
    for shard in range(3):
        assert sorted(r.slot for r in slots if r.s == shard) == list(range(counts[shard]))
    assert sharding.with_shard(docs.limit(0)).count() == 0
