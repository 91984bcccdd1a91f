"""Operators on texts, against plain-Python versions.  All texts here are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from exportsync.llm import decontamination, near_duplicates, personal_data, quality, repeated_lines, words

DOCS = "doc_id long, text string, overlap string, digest string, rating int, row string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def docs(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i if not isinstance(x, tuple) else x[0], x if not isinstance(x, tuple) else x[1], "o", None, 7, "r")
            for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ascii_upper(text):
    return re.sub("[a-z]+", lambda m: m[0].upper(), text)


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdeéß") for _ in range(r.randint(2, 7))) for _ in range(n))


def test_words_of_slices_match_a_regular_expression(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(words, "SLICE_BYTES", 40)
    texts = ["", None, "A-b É1", "x" * 300, "a", "b", " tail ", prose(1, 90)]
    got = [[found.word(i).decode() for i in range(len(found.starts)) if found.text[i] == row]
           for start, end, found in words.slices(pa.array(texts)) for row in range(end - start)]
    assert got == [plain_words(t) for t in texts]


@pytest.mark.parametrize("block_chars", [10 ** 6, 150])
def test_benchmark_passages(spark, block_chars):
    long, other = prose(5, 25), prose(6, 14)
    items = spark.createDataFrame([("9", long), ("10", other), ("11", "Zip zap"), ("12", None), ("13", "..."),
                                   ("14", long)], "item_id string, text string")
    texts = [f"é {ascii_upper(long)}! end", " ".join(long.split()[3:14]), " ".join(long.split()[3:12]), "a zip-ZAP b",
             f"{other} {long}", None, "", prose(7, 3000), (4, other), (None, "zip zap")]
    found = decontamination.with_overlap(docs(spark, texts), items, "found", block_chars=block_chars).collect()
    windows = {}
    for i in items.collect():
        w = plain_words(i.text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(i.item_id)
    for row in found:
        w, hit, ids = plain_words(row.text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if of := windows.get(tuple(w[k:k + n])):
                    hit.update(range(k, k + n))
                    ids |= of
        assert (row.found.n_words, row.found.n_hit, row.found.item_ids) == (len(w), len(hit), sorted(ids))
        covered = [x for s in row.found.spans for x in plain_words(row.text[s.start:s.end])]
        assert covered == [w[i] for i in sorted(hit)]
    kept = decontamination.drop_contaminated(docs(spark, texts), items)
    assert kept.columns == docs(spark, texts).columns and kept.count() == 4
    cut = {r.text for r in decontamination.cut_passages(docs(spark, texts), items).collect()}
    assert {"é ! end", "a  b", None, ""} <= cut
    assert decontamination.drop_contaminated(docs(spark, texts).limit(0), items.limit(0)).count() == 0


def shingles(text):
    w = plain_words(text)
    return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def weighted_similarity(x, y, weights):
    both = sum(min(x[g], y[g]) * weights[g] for g in x.keys() & y.keys())
    return both / max(1e-9, sum(max(x[g], y[g]) * weights[g] for g in x.keys() | y.keys()))


def test_near_duplicate_classes_match_all_pairs(spark):
    r, texts = random.Random(2), []
    for family in range(6):
        base = prose(family, 160).split()
        for _ in range(7):
            changed = list(base)
            for _ in range(r.choice([0, 1, 2, 3, 12])):
                changed[r.randrange(len(changed))] = prose(r.random(), 1)
            texts.append(" ".join(changed))
    common = prose(99, 60)
    texts += [f"{prose(100 + i, 60)} {common}" for i in range(25)] + ["", None, "", "?!", "one two", "One, two", "x"]
    texts.append((3, texts[3]))
    frame = docs(spark, texts)
    weights = near_duplicates.cell_weights(frame.select("text"))
    import pyarrow as pa
    sampler = near_duplicates.WeightedSampler(weights)
    pairs = [(i, j) for i in range(len(texts) - 1) for j in range(i)]
    near = sampler.similarity(*(pa.array([texts[p[k]] for p in pairs], pa.string()) for k in (0, 1)))
    bags = [shingles(t) for t in texts[:-1]]
    found_in = Counter(g for bag in [*bags, bags[3]] for g in bag)
    inverse = {g: 1 + math.log((1 + len(texts)) / (1 + n)) for g, n in found_in.items()}
    plain = [weighted_similarity(bags[i], bags[j], inverse) for i, j in pairs]
    assert all(abs(a - b) < 0.01 for a, b in zip(near, plain))  # cells may be shared
    group = list(range(len(texts) - 1))
    for (i, j), s in zip(pairs, near):
        if s >= 0.8 or (texts[i] or "") == (texts[j] or ""):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    got = {(r.doc_id, r.class_id) for r in near_duplicates.with_class(frame, "class_id").collect()}
    assert got == {(i, min(k for k, g in enumerate(group) if g == group[i])) for i in range(len(group))}
    kept = near_duplicates.keep_one_of_each(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert near_duplicates.keep_one_of_each(frame.limit(0)).count() == 0


def test_personal_data_formats_and_what_patterns_introduce(spark):
    card = "4111 1111 1111 1111"
    seeds = [f"Order {prose(i, 5)} write to me: ana{i}@mail.example now" for i in range(6)]
    texts = seeds + ["Please write to me: bob(at)mail9.example now", f"{prose(8, 4)} code 12345 then", None, "",
                     f"é {card}, 1.2.3.256 10.0.0.1 +56 9 1234-5678 4111 1111 1111 1112", "a@b a@b.c@d.e " + "x" * 5000,
                     "7" * 30000, (None, seeds[0])]
    rows = personal_data.personal_data(docs(spark, texts)).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == len(texts)
    text = lambda r, spans: [(x.kind, texts[r.doc_id][x.start:x.end]) for x in spans]
    assert text(got[10], got[10].seeds) == [("card", card), ("ip", "10.0.0.1")]
    assert text(got[11], got[11].seeds) == [("email", "a@b.c")]
    assert text(got[6], got[6].spans) == [("email", "bob(at)mail9.example")] and got[6].seeds == []
    assert all(not got[i].spans for i in (7, 8, 9, 12))
    assert personal_data.personal_data(docs(spark, texts).limit(0)).count() == 0


def test_identifiers_side_by_side_have_patterns(spark):
    texts = [f"ana{i}@mail.example phone +56 91234567{i}" for i in range(4)] + ["bo7@mail.example phone 5551-234x"]
    texts += [f"{prose(i, 3)} card AB1234{i} eva{i}@mail.example" for i in range(4)] + ["own card AB99999 eva(at)mail9.example"]
    got = {r.doc_id: r for r in personal_data.personal_data(docs(spark, texts)).collect()}
    assert {x.pattern for i in range(4) for x in got[i].seeds if x.kind == "phone"} == {"# phone"}
    assert [(x.kind, texts[4][x.start:x.end]) for x in got[4].spans] == [("email", "bo7@mail.example"), ("phone", "5551-234x")]
    assert ("email", "eva(at)mail9.example") in [(x.kind, texts[9][x.start:x.end]) for x in got[9].spans]


def test_repeated_lines_keep_their_first_place(spark):
    line, short = prose(3, 20), prose(4, 6)
    texts = [f"own a\n{line}\n{short}", f"{ascii_upper(line)}!\né own b\n{line}", f"{short}\nown c\n {line} ", None, "",
             (5, f"{line}\nx"), (5, f"{line}\nx"), (None, line)]
    out = repeated_lines.without_repeated_lines(docs(spark, texts)).collect()
    by = {(r.doc_id, (r.text or "")[:3]): r for r in out}
    assert len(out) == len(texts)
    assert by[0, "own"].text == texts[0]
    assert by[1, "é o"].text == "é own b\n" and by[2, short[:3]].text == f"{short}\nown c\n"
    assert [r.text for r in out if r.doc_id == 5] == ["x", "x"] and [r.text for r in out if r.doc_id is None] == [""]
    assert [r.text for r in out if r.doc_id in (3, 4)] == [None, ""]
    for r in out:
        given = next(t if not isinstance(t, tuple) else t[1] for i, t in enumerate(texts)
                     if (i if not isinstance(t, tuple) else t[0]) == r.doc_id)
        assert all(plain_words(given[s.start:s.end]) == plain_words(line) for s in r.removed)
    assert repeated_lines.without_repeated_lines(docs(spark, texts).limit(0)).count() == 0


def test_repeated_passages_inside_different_lines(spark):
    passages = [prose(100 + i, 51) for i in range(40)]
    texts = [f"{prose(200 + i, i % 23)} {p}, {prose(300 + i, 17)}" for i, p in enumerate(passages)]
    texts += [f"x\n{prose(400 + i, 30)}. {ascii_upper(p)} {prose(500 + i, i % 19)}\ny" for i, p in enumerate(passages)]
    texts += [prose(600, 3000), " ".join(["same"] * 3000), prose(601, 20) + " " + prose(602, 12), prose(603, 20) + " " + prose(602, 12)]
    out = {r.doc_id: r for r in repeated_lines.without_repeated_lines(docs(spark, texts)).collect()}
    for i, passage in enumerate(passages):
        first, second = out[i], out[i + 40]
        assert first.text == texts[i] and len(second.removed) == 1
        cut = plain_words(texts[i + 40][second.removed[0].start:second.removed[0].end])
        assert len(cut) >= 25 and " ".join(cut) in " ".join(plain_words(passage))
        assert plain_words(second.text)[:31] == plain_words(texts[i + 40])[:31]
    assert out[80].text == texts[80] and [out[i].text for i in (82, 83)] == texts[82:]
    assert len(plain_words(out[81].text)) == 25


def test_repeated_passages_are_cut_to_their_ends(spark):
    passages = [prose(800 + i, 51 + i) for i in range(30)]
    texts = [f"one{i} {prose(900 + i, i)} a{i} {p} b{i} {prose(1000 + i, 9)}" for i, p in enumerate(passages)]
    texts += [f"two{i} {prose(1100 + i, 30 - i)} c{i} {p} d{i} {prose(1200 + i, 40)}" for i, p in enumerate(passages)]
    out = {r.doc_id: r for r in repeated_lines.without_repeated_lines(docs(spark, texts)).collect()}
    for i, passage in enumerate(passages):
        assert out[i].text == texts[i]
        assert [texts[30 + i][s.start:s.end].strip() for s in out[30 + i].removed] == [passage]


def test_repeated_passages_wrapped_into_short_lines(spark):
    def wrap(text, n):
        w = text.split()
        return "\n".join(" ".join(w[i:i + n]) for i in range(0, len(w), n))
    long, verse, note, phrase = prose(700, 120), prose(701, 40), prose(702, 18), prose(703, 9)
    texts = [f"{prose(704, 9)}\n{wrap(long, 8)}\n{prose(705, 7)}", wrap(verse, 6), wrap(note, 5), f"{phrase}\n{prose(706, 9)}",
             f"{prose(707, 5)}\n{wrap(long, 11)}\n{prose(708, 6)}", wrap(verse, 7), note, f"{phrase}\n{prose(709, 9)}"]
    out = {r.doc_id: r.text for r in repeated_lines.without_repeated_lines(docs(spark, texts)).collect()}
    assert [out[i] for i in (0, 1, 2, 3, 7)] == [texts[i] for i in (0, 1, 2, 3, 7)]
    assert out[5] == out[6] == ""
    left = plain_words(out[4])
    assert left[:5] == plain_words(texts[4])[:5] and left[-6:] == plain_words(texts[4])[-6:] and len(left) == 11


@pytest.mark.parametrize("frequent", [2, 10_000])
def test_places_of_runs_after_the_first(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeated_lines, "FREQUENT", frequent)
    r = random.Random(9)
    rows = [(r.choice([None, 1, 2, 3]), r.choice([b"a", b"b"]), start, start + 5, r.choice([7, 7, 7, 8, 9, 10 + start]))
            for start in r.choices(range(12), k=300)]
    runs = spark.createDataFrame(rows + rows[:20], "id long, row binary, start long, end long, run long")
    first, expected = {}, []
    for x in rows:
        first[x[4]] = min(first.get(x[4], x), x, key=lambda x: (x[0] is None, x[0] or 0, *x[1:4]))
    for _, row, start, end, run in rows + rows[:20]:
        _, *kept, _ = first[run]
        if row != kept[0] or start >= kept[2]:
            expected.append((row, start, end, *kept))
    found = repeated_lines._later_places(runs).select("row", "start", "end", "first.*").collect()
    assert sorted((bytes(a), b, c, bytes(d), e, f) for a, b, c, d, e, f in found) == sorted(expected)


def test_runs_are_shuffled_once(spark, monkeypatch):
    plans, keep = [], repeated_lines.cut_lineage

    def plan_of(df):
        return df._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(repeated_lines, "cut_lineage", lambda df: plans.append(plan_of(df)) or keep(df))
    runs = spark.range(1000).selectExpr("id", "binary('a') AS row", "id AS start", "id + 5 AS end", "id % 400 AS run")
    placed = plan_of(repeated_lines._later_places(runs))
    # Only rows of frequent runs are grouped beforehand, and each task groups its own first.
    assert len(plans) == 1 and re.search(r"Aggregate.*BroadcastHashJoin \[run", plans[0], re.DOTALL), plans
    assert placed.count("Exchange hashpartitioning(run") == 1 and "SortMergeJoin" not in placed, placed


def test_quality_on_held_out_documents(spark, data_dir):
    from pyspark.sql import functions as F
    folder = f"{data_dir}/sf0.1"
    docs_, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    grades = quality.grades_of(labels)
    held = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4)) == 0
    model = quality.fit_on(docs_, grades.where(~held))
    assert model.thresholds[0] < model.thresholds[1]
    rated = quality.with_rating(docs_.select("doc_id", "text"), model, "rating").join(
        grades.where(held), F.col("doc_id") == F.col("id"))
    kept = {r.grade: r.kept for r in rated.groupBy("grade").agg(
        F.avg(F.col("rating.keep").cast("int")).alias("kept")).collect() if r.grade is not None}
    assert kept[2] > 0.97 and kept[0] < 0.05 and kept[1] < 0.35


def test_quality_of_odd_documents(spark):
    frame = docs(spark, [None, "", "a" * 10000, "fine words", (None, "fine words")])
    ratings = spark.createDataFrame([(3, 2), (2, 0), (2, 0), (1, None), (None, 1)], "id long, grade int")
    kept = quality.keep_good(frame, ratings)
    assert kept.columns == frame.columns
    assert quality.keep_good(frame, ratings.limit(0)).count() == 5
    assert quality.keep_good(frame.limit(0), ratings).count() == 0
