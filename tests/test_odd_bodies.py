"""Fetched bodies with rare but valid contents keep all their cells and items.

All bodies here are made up for the tests.
"""

import json

import pytest

from exportsync.functions.amounts import default_amount, locale_amount
from exportsync.sources import bodies as B


def body(spark, text, kind):
    return spark.createDataFrame([(1, "https://a.example/x", None, kind, text.encode())],
                                 "body_id long, url string, fetched_at timestamp, content_type string, body binary")


def test_records_that_start_with_an_empty_cell_keep_their_cells(spark):
    text = 'id,name,email\n,Ana,a@x\n,,\n"",B,\n1,"a,b",c\n'
    got = [r.cells for r in B.csv_payload_rows(body(spark, text, "text/csv")).orderBy("row_no").collect()]
    assert got == [["id", "name", "email"], ["", "Ana", "a@x"], ["", "", ""], ["", "B", ""], ["1", "a,b", "c"]]


def test_a_repeated_member_loses_no_item(spark):
    text = '{"data": [{"id": 1, "status": "a", "status": "b"}, {"id": 2}]}'
    got = B.json_envelope_rows(body(spark, text, "application/json")).orderBy("item_no").collect()
    assert [json.loads(r.item) for r in got] == [{"id": 1, "status": "b"}, {"id": 2}]


VALID = ['[{"id": 1, "x": [1, {"y": "z"}]}, {"id": 2}]', ' {"data": [{"id": 1, "x": [1, {"y": "z"}]}, {"id": 2}], "n": 2}',
         '\n[{"id": 1}, null, "a", "{}", 2.50]', '\r\n\t{"data": [{"id": 1, "id": 2}, "null"]}', '\n{"data": {"id": 1}}',
         '[{"data": [5]}]', "[]", "null", '"x"', '{"data": [1], "data": [2]} ', '{"Data": [1]}', '{"x": 1}']
INVALID = ["\n", '\n[{"id": 1}, {bad]', "[{'id': 1}]", '[{"id": NaN}]', '{"data": [1], "x": -Infinity}', '[{"id": 1}] x',
           '[{"id": 1}]], [[2]', '[{"id": 1}]}, {"a": 2', '[1], "b": 2', "[1], [2]", "[1,]", "[01]", "[1] // x", "[1]\0", '{"data": [7], "k": [}']


@pytest.mark.parametrize("text", VALID + INVALID)
def test_items_are_those_of_valid_json(spark, text):
    got = [json.loads(r.item) if r.item else None for r in
           B.json_envelope_rows(body(spark, text, "application/json")).orderBy("item_no").collect()]
    doc = json.loads(text) if text in VALID else None
    items = doc.get("data") if isinstance(doc, dict) else doc
    assert got == (items if isinstance(items, list) else [])


def test_ids_are_plain_decimals(spark):
    text = '[{"id": 1e3}, {"id": 1e25}, {"id": 7}, {"id": 1.50}, {"id": "1e3"}, {"id": 100}]'
    got = B.keyed_items(body(spark, text, "application/json")).orderBy("item_no").collect()
    assert [r.id for r in got] == ["1000", "1" + "0" * 25, "7", "1.5", "1e3", "100"]


def test_amounts_end_with_a_digit(spark):
    rows = spark.createDataFrame([("12\n",), ("12.",), ("12.5",), ("$1.200\n",), ("$1.200",)], "t string")
    got = [tuple(None if x is None else float(x) for x in r) for r in
           rows.select(default_amount("t"), locale_amount("t")).collect()]
    assert got == [(None, None), (None, None), (12.5, None), (None, None), (None, 1200.0)]
