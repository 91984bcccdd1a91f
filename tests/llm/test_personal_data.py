"""Personal data in made-up texts, against Python's own patterns, and in very long texts."""

import random
import re

from exportsync.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        twice = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(twice) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _expected(text):
    found = [(m.start(), i, kind, m.end()) for i, (kind, p) in enumerate(PATTERNS.items())
             for m in re.finditer(p, text or "") if _valid(kind, m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_base_formats_match_plain_patterns(spark):
    r = random.Random(12)
    pieces = ["a", "@", ".", "-", " ", "+", "1", "25", "256", "4111 1111 1111 1111", "+56 9 1234 5678", "x@y.z", "10.0.0.1", "é",
              "😀", "(", ")", "%", "\n", "0000-0000-0000"]
    texts = [None, "", *("".join(r.choice(pieces) for _ in range(r.randint(1, 40))) for _ in range(1500))]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = personal_data.personal_data(frame).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: [(x.kind, x.start, x.end) for x in r.seeds] for r in rows} == {i: _expected(t) for i, t in enumerate(texts)}


def test_very_long_texts_and_words(spark):
    many = " ".join(f"word{i} a{i}@x.example" for i in range(20_000))
    # Long words before an identifier count whole, so both places share one pattern.
    long = "n" * 300 + " " + "m" * 300
    learnt = [f"{long} a{i}@x.example" for i in range(8)] + [f"{long} AB-{i}2345" for i in range(2)]
    frame = spark.createDataFrame([(0, many), (1, "a@b.c," * 20_000), *enumerate(learnt, 10)], "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.personal_data(frame).collect()}
    assert [(x.kind, x.start, x.end) for x in rows[0].seeds] == _expected(many)
    assert len(rows[1].seeds) == 20_000
    for i in (18, 19):
        assert [(x.kind, x.start, x.end) for x in rows[i].spans] == [("email", 602, 610)]
