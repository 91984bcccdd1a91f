"""Persons among customer records.  All names and contacts are made up for the tests."""

import random
from collections import Counter

from exportsync.operators.components import connected_components
from exportsync.plans import identities


def _persons(records):
    """Persons by a plain search: follow shared contacts until nothing new is found."""
    by_contact, contacts = {}, {}
    for id, email, phone in records:
        email = (email or "").strip().lower()
        digits = "".join(c for c in phone or "" if c in "0123456789")
        contacts[id] = [c for c in (("e", email) if email not in ("", "-") else None,
                                    ("p", digits[-8:]) if len(digits) >= 8 else None) if c]
        for c in contacts[id]:
            by_contact.setdefault(c, []).append(id)
    person = {}
    for id in sorted(contacts, key=str.encode):
        todo = [id]
        while todo:
            x = todo.pop()
            if x not in person:
                person[x] = id
                todo += [y for c in contacts[x] for y in by_contact.pop(c, [])]
    sizes = Counter(person.values())
    return {(id, p, sizes[p]) for id, p in person.items()}


def _found(spark, records):
    frame = spark.createDataFrame(records, "id string, email string, phone string").repartition(5)
    rows = [tuple(r) for r in identities.identities(frame).collect()]
    assert len(rows) == len(records)
    return set(rows)


def test_long_chains_and_a_shared_phone(spark):
    r = random.Random(8)
    # Each record of a chain shares its email with the one before and its phone with the next.
    chain = [(f"c{r.random()}", f" User{i // 2}@X.example\t", f"+56 9 {(i + 1) // 2:08d}") for i in range(300)]
    desk = [(f"d{i}", f"guest{i}@y.example", "(600) 123-45678") for i in range(900)]
    odd = [("", None, None), ("-", "-", "-"), ("é", "", "1234567"), ("Z", " - ", "123 4567"), ("z", None, "+1 600 123 45678")]
    records = chain + desk + odd
    r.shuffle(records)
    found = _found(spark, records)
    assert found == _persons(records)
    assert {n for id, _, n in found if id.startswith("c")} == {300}
    assert {n for id, _, n in found if id.startswith("d")} == {901}


def test_random_contacts(spark):
    r = random.Random(9)
    records = [(str(i), r.choice([None, "-", f"{r.randrange(150)}@x.example"]), r.choice([None, f"{r.randrange(150):09d}"]))
               for i in range(300)]
    assert _found(spark, records) == _persons(records)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([("a", "a")], "a string, b string")).collect() == []
    assert _found(spark, [("1", None, None)]) == {("1", "1", 1)}


def test_customers_after_all_exports(spark, sf001):
    out = identities.customer_identities(spark, sf001)
    rows = out.collect()
    assert dict(out.dtypes) == {"id": "string", "person_id": "string", "records": "bigint"}
    table = identities.customers_sync(spark, sf001).select("id", "email", "phone").collect()
    assert {tuple(r) for r in rows} == _persons([tuple(r) for r in table]) and len(rows) == len(table)


def test_components_match_a_search(spark):
    r = random.Random(4)
    links = [(r.randrange(60), r.randrange(60)) for _ in range(40)] + [(i, i + 1) for i in range(100, 140)] + [(7, 7)]
    group = {n: n for link in links for n in link}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: g for n, g in group.items() if n != g}
