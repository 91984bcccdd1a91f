"""Spelling variants against a comparison of all pairs.  All words are made up for the tests."""

import random
from collections import Counter

from pyspark.sql import functions as F

from exportsync.llm import spelling


def _one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def _expected(words, min_chars, min_count, ratio):
    n = {w: c for w, c in Counter(w for w in words if w is not None).items() if c >= min_count and len(w) >= min_chars}
    near = {w: [x for x in n if _one_edit(w, x)] for w in n}
    form = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: f for w, f in form.items() if n[f] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}


def test_variants_match_a_comparison_of_all_pairs(spark, monkeypatch):
    r = random.Random(3)
    stems = ["".join(r.choice("abé") for _ in range(r.randint(6, 9))) for _ in range(60)]
    words = [None, "", "z" * 30_000, "z" * 29_999, "😀" * 8, "😀" * 7] * 2
    for stem in stems:
        words += [stem] * r.choice((1, 2, 30, 300))
        for _ in range(3):
            i = r.randrange(len(stem))
            words += [stem[:i] + r.choice(["", "a", "b", "é", stem[i] + "a"]) + stem[i + 1:]] * r.choice((1, 2, 3, 20))
    frame = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(4)
    for block in (spelling.BLOCK, 4):  # also with groups cut into many blocks
        monkeypatch.setattr(spelling, "BLOCK", block)
        got = spelling.spelling_variants(frame, min_chars=6, min_count=2, ratio=5)
        assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        rows = list(map(tuple, got.collect()))
        assert len(rows) == len(set(rows)) and set(rows) == _expected(words, 6, 2, 5)


def test_forms_lead_to_the_last_root(spark):
    chain = ["aaaaaaa" + "b" * i for i in range(6)]
    frame = spark.createDataFrame([(w,) for i, w in enumerate(chain) for _ in range(2 ** (i + 1))], "word string")
    got = {r.word: r.root for r in spelling.spelling_variants(frame, ratio=2).collect()}
    assert got == dict.fromkeys(chain, chain[-1])
    assert spelling.spelling_variants(frame.limit(0)).collect() == []


def test_words_of_a_text(spark):
    text = spark.createDataFrame([("ÀÉ Don't x2y ÿ×Ünï",), (None,)], "text string")
    words = text.select(F.transform(spelling.word_runs(F.col("text")), spelling.lower_ascii).alias("w")).collect()
    assert [r.w for r in words] == [["ÀÉ", "don", "t", "x", "y", "ÿ×Ünï"], None]
