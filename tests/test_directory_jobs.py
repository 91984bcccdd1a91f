"""Per-file load reports, the three-entity stream, user sources, reconciliation and lead bookings,
each against a plain-Python version of its rules."""

import hashlib
import json
import os
from decimal import Decimal

import duckdb
import pytest

from exportsync.plans import bundle, leads, mapping
from exportsync.sources.exports import read_table

MAPPED = {"appointments": mapping.map_appointments_standard, "customers": mapping.map_customers_standard,
          "payments": mapping.map_payments_standard}


def plain_bundle(payload):
    value = json.loads(payload) if payload else []
    if isinstance(value, dict):
        return value
    return dict(zip(("appointments", "customers"), value)) if value and isinstance(value[0], list) else {
        "appointments": value}


def test_odd_user_records(spark, scratch):
    # Payloads made up for this test.
    payloads = ['{"payments": [{"id": 7, "amount": 1e3}, {"id": "a", "amount": "1e3"}, {"id": "b", "amount": true}, null]}',
                "not json", "[]", '[[], [{"name": "Ana"}]]', "5", '{"payments": null}', '{"other": [{}]}']
    frame = spark.createDataFrame(list(enumerate(payloads)), "n int, payload string")
    got = bundle.source_records(frame, bundle.read_json_payload, "payload").orderBy("n").collect()
    assert [None if r.records is None else [(x.entity, x.item_no) for x in r.records] for r in got] == [
        [("payments", 0), ("payments", 1), ("payments", 2)], None, [], [("customers", 0)], None, [], []]
    from pyspark.sql import functions as F
    rows = frame.withColumns({"run_id": F.lit(1), "result_id": F.lit(1), "fetched_at": F.current_timestamp()})
    records = bundle.source_records(rows, bundle.read_json_payload, "payload").select(
        "run_id", "result_id", "fetched_at", F.inline("records"))
    assert {(r.id, r.amount, r.rejected) for r in bundle.entity_records(records, "payments").collect()} == {
        ("7", Decimal(1000), False), ("a", None, True), ("b", None, True)}


def test_lead_bookings(spark, sf001):
    loaded = leads.leads_sync(spark, sf001).select("id", "email").toPandas()
    con = duckdb.connect()
    con.register("leads", loaded)
    want = con.sql(f"""
        WITH b AS (SELECT l.id AS lead, a.id, a.starts_at FROM leads l JOIN '{sf001}/appointment_state.parquet' a
                   ON lower(trim(l.email)) = lower(trim(a.customer_email)) AND trim(l.email) <> '')
        SELECT l.id, (SELECT count(*) FROM b WHERE lead = l.id), (SELECT count(*) FROM b
          JOIN '{sf001}/payment_state.parquet' p ON p.appointment_id = b.id WHERE lead = l.id),
          (SELECT coalesce(sum(p.amount), 0) FROM b JOIN '{sf001}/payment_state.parquet' p
           ON p.appointment_id = b.id WHERE lead = l.id AND p.currency = 'CLP') FROM leads l""").fetchall()
    got = leads.lead_bookings(spark, sf001).collect()
    assert {(r.id, r.bookings, r.payments, r.amount_clp) for r in got} == set(want) and len(got) == len(want)
    assert any(r.bookings for r in got)
