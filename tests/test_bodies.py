"""Fetched bodies: CSV splitting, JSON envelopes, ids, links, fallback."""

import json

from pyspark.sql import functions as F

from exportsync.plans.fetched import pick_sources, source_candidates
from exportsync.sources import bodies as B
from exportsync.sources.links import export_links

DDL = "body_id bigint, url string, fetched_at timestamp, content_type string, body binary"


def frame(spark, rows):
    from datetime import datetime
    return spark.createDataFrame(
        [(i, u, datetime(2025, 1, 1, 0, 0, i), t, bytearray(b)) for i, u, t, b in rows], DDL)


# Invented CSV bodies, made up for the test: a BOM, a quoted newline, a doubled
# quote, a blank line, short and long rows, an invalid UTF-8 byte, CRLF ends.
CSV = (b"\xef\xbb\xbf\"ID\",\"Name\",Email\n\"1\",\"Ana \"\"A\"\"\nRojas\",a@x.example\n\n"
       b"2,B\xffo\r\n3,Cy,c@x.example,extra\n")


def test_csv_payload_rows(spark):
    df = frame(spark, [(1, "https://s.example/a", "text/csv", CSV),
                       (2, "https://s.example/b", "text/csv", b"<html>login</html>"),
                       (3, "https://s.example/c", "text/csv", b"ID,Name\n")])
    got = {(r.body_id, r.row_no): r.cells for r in B.csv_payload_rows(df).collect()}
    assert got == {
        (1, 0): ["ID", "Name", "Email"],
        (1, 1): ["1", 'Ana "A"\nRojas', "a@x.example"],
        (1, 2): ["2", "B�o"],
        (1, 3): ["3", "Cy", "c@x.example", "extra"],
        (3, 0): ["ID", "Name"],
    }


def json_body(obj):
    return json.dumps(obj).encode()


def test_json_items_and_keys(spark):
    # Invented API payloads, made up for the test.
    df = frame(spark, [
        (1, "https://s.example/j1", "application/json",
         json_body([{"id": 0, "customer_email": "a@x.example"}, {"id": None}, {}, None, 5,
                    {"id": "", "starts_at": None, "service_name": "Tour"}])),
        (2, "https://s.example/j2", "application/json",
         json_body({"data": [{"id": 7, "extra": {"z": [1, 2.5], "a": "ñ"}}]})),
        (3, "https://s.example/j3", "application/json", json_body({"data": None})),
        (4, "https://s.example/j4", "application/json", json_body({"code": "forbidden"})),
        (5, "https://s.example/j5", "application/json", b"{not json"),
    ])
    items = {(r.body_id, r.item_no): r.item for r in B.json_envelope_rows(df).collect()}
    assert sorted(items) == [(1, 0), (1, 1), (1, 2), (1, 3), (1, 4), (1, 5), (2, 0)]
    assert items[(1, 3)] is None
    keyed = {(r.body_id, r.item_no): r.id for r in B.keyed_items(df).collect()}
    assert keyed == {(1, 0): "0", (1, 5): "", (2, 0): "7"}
    filled = {(r.body_id, r.item_no): (r.id, r.filled)
              for r in B.backfill_ids(B.map_appointments_api(df)).collect()}
    import hashlib
    want = hashlib.sha1(b"|None|Tour").hexdigest()[:16]
    assert filled[(1, 5)] == (want, True)
    assert filled[(1, 0)] == ("0", False)
    values = {(r.item_no, r.member): r.value for r in B.canonical_json_values(df).collect()
              if r.body_id == 2}
    assert json.loads(values[(0, "extra")]) == {"a": "ñ", "z": [1, 2.5]}
    assert values[(0, "extra")].index('"a"') < values[(0, "extra")].index('"z"')
    assert values[(0, "id")] == "7"


def test_source_fallback_prefers_csv_then_json(spark):
    df = frame(spark, [
        (1, "https://one.example/x", "text/csv", b"ID\n1\n"),
        (2, "https://one.example/y", "application/json", json_body([{"id": 1}])),
        (3, "https://two.example/x", "text/csv", b"<html></html>"),
        (4, "https://two.example/y", "application/json", json_body([{"id": 1}, {"id": 2}])),
    ])
    got = sorted((r.site, r.source, r.body_id, r.row_no)
                 for r in pick_sources(source_candidates(df)).collect())
    assert got == [("https://one.example", "csv", 1, 1), ("https://two.example", "json", 4, 0),
                   ("https://two.example", "json", 4, 1)]
    only_csv = pick_sources(source_candidates(df), "csv").collect()
    assert {r.site for r in only_csv} == {"https://one.example"}


def test_export_links(spark):
    pages = spark.createDataFrame([
        (1, "https://a.example", "<a href='https://a.example/x?module=appointments&amp;action=Export'>"),
        (2, "https://b.example/", '<a href="admin.php?page=p&module=appointments&action=export">'
                                   '<script>u="admin-ajax.php?action=x_export&n=1";</script>'),
        (3, "https://c.example/", "<p>nothing</p>"),
    ], "page_id bigint, base_url string, html string")
    got = {(r.page_id, r.module): (r.export_url, r.rule) for r in export_links(pages).collect()}
    assert got[(1, "appointments")] == (
        "https://a.example/x?module=appointments&amp;action=Export", 1)
    assert got[(2, "appointments")] == ("https://b.example/admin.php?page=p&module=appointments&action=export", 1)
    assert got[(2, "customers")] == ("https://b.example/wp-admin/admin-ajax.php?action=x_export&n=1", 2)
    assert got[(3, "payments")] == (
        "https://c.example/wp-admin/admin.php?page=agenda&module=payments&action=export", 3)
