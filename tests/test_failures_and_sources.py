"""Runs that fail, payments with unreadable amounts, user sources and the revenue report."""

import re
from collections import defaultdict
from decimal import Decimal

import pytest

from exportsync.plans import bundle, fetched, loads, mapping, revenue
from exportsync.plans.ledger import RunLedger
from exportsync.schemas import UPDATE_COLUMNS, empty_table
from exportsync.sources.bundle import bundle_source, route_bundle
from exportsync.sources.exports import read_table
from exportsync.sources.store import TableStore


def test_run_that_cannot_read_its_input_is_recorded(spark, scratch):
    with pytest.raises(Exception):
        fetched.booking_sync(spark, f"{scratch}/missing", root=scratch)
    run = RunLedger(spark, scratch).ledger().first()
    assert (run.job_name, run.status) == ("bookings", "error") and run.error


def test_unreadable_amounts_are_set_aside(spark, scratch):
    amounts = {"a": "12.5", "b": "$120.000", "c": None, "d": "-", "e": "-3", "f": "abc"}
    empty = {c: "CAST(NULL AS STRING)" for c in UPDATE_COLUMNS["payments"]} | {"paid_at": "CAST(NULL AS TIMESTAMP)"}
    batch = spark.createDataFrame(list(amounts.items()), "id string, amount string").selectExpr(
        "id", "amount", *[f"{v} AS {c}" for c, v in empty.items() if c != "amount"])
    store = TableStore(spark, scratch)
    got = loads.load_table(store, RunLedger(spark, scratch), "payments", empty_table(spark, "payments"),
                           batch, loads.RUN_TS, "payments")
    assert {r.id: r.amount for r in got.collect()} == {
        "a": Decimal("12.5"), "c": None, "d": None, "e": Decimal(-3)}
    assert {(r.id, r.rejected_text) for r in store.read("payments_rejects").collect()} == {
        ("b", "$120.000"), ("f", "abc")}


def test_user_function_runs_on_executors(spark):
    def fetch(site):
        if site == "west":
            raise ConnectionError("no answer")
        yield "appointments", {"id": f"{site}-1"}
        yield "customers", {"id": f"{site}-2", "name": "Ana"}

    spark.dataSource.register(bundle_source(fetch, ["north", "west", "south"], "three_sites"))
    read = spark.read.format("three_sites").load()
    assert [r.failure for r in read.where("failure IS NOT NULL").collect()] == ["west: ConnectionError: no answer"]
    routed = route_bundle(read)
    assert sorted(r.record for r in routed["appointments"].collect()) == ['{"id": "north-1"}', '{"id": "south-1"}']
    assert routed["customers"].count() == 2 and routed["payments"].count() == 0


def test_failing_sources_are_skipped(spark, sf001, scratch):
    # Made up: one run whose first source raises, and one whose sources all do.
    rows = [(1, 10, "a", "api", 1, "fail"), (2, 10, "a", "csv", 2, '[{"id": "x", "status": "s"}]'),
            (3, 11, "a", "api", 1, None), (4, 11, "a", "csv", 2, "fail"),
            (5, 12, "a", "api", 1, '{"payments": [{"id": "p", "amount": 12345678901234567.89}]}')]
    folder = f"{scratch}/in"
    spark.createDataFrame(rows, "result_id long, run_id long, site string, source string, priority long, payload string").selectExpr(
        "*", "TIMESTAMP '2025-01-01 00:00:00' AS fetched_at").write.parquet(f"{folder}/source_results.parquet")
    for name in ("appointment_state", "customer_state", "payment_state"):
        read_table(spark, sf001, name).limit(0).write.parquet(f"{folder}/{name}.parquet")

    def read(payload):
        if payload == "fail":
            raise TimeoutError("too slow")
        return bundle.read_json_payload(payload)

    got = {(r.entity, r.id): r for r in bundle.source_bundle_load(spark, folder, read=read, root=scratch).collect()}
    assert set(got) == {("appointments", "x"), ("payments", "p")} and got["appointments", "x"].result_id == 2
    assert got["payments", "p"].amount == Decimal("12345678901234567.89")
    runs = {r.id: (r.status, r.error) for r in RunLedger(spark, scratch).ledger().collect()}
    assert runs[10][0] == runs[12][0] == "success"
    assert runs[11] == ("error", "every source failed: TimeoutError: too slow")
    assert {tuple(r) for r in bundle.custom_source_bundle(spark, folder, read).select("entity", "id").collect()} == set(got)


def test_months_are_those_of_utc(spark, sf001):
    want = sorted(map(str, revenue.revenue_by_service(spark, sf001).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        assert sorted(map(str, revenue.revenue_by_service(spark, sf001).collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_revenue_by_service(spark, sf001):
    def amount(text):
        if text and re.fullmatch(r"\$?-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)", text):
            return Decimal(re.sub("[$.]", "", text))

    files = {r.export_id: r for r in read_table(spark, sf001, "export_files").collect()}
    cells = {(r.export_id, r.line_no): r for r in read_table(spark, sf001, "payment_exports").collect()}
    last = {}
    for r in mapping.map_payments_fuzzy(spark, sf001).select("id", "export_id", "line_no").collect():
        f = files[r.export_id]
        last[r.id] = max(last.get(r.id, ()), (f.modified_at, f.path, r.export_id, r.line_no))
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for *_, export_id, line_no in last.values():
        row = cells[export_id, line_no]
        values = [amount(x) for x in (row.total_amount, row.paid_amount, row.due_amount)]
        sums = want[row.service or None]
        for i, x in enumerate([1, *[v or 0 for v in values], int(None in values)]):
            sums[i] += x
    got = defaultdict(lambda: [0, 0, 0, 0, 0])
    rows = revenue.revenue_by_service(spark, sf001).collect()
    for r in rows:
        for i, x in enumerate(r[2:]):
            got[r.service][i] += x
    assert got == want
    assert len({(r.month, r.service) for r in rows}) == len(rows)
    assert all(r.month is None or r.month.day == 1 for r in rows) and any(r.month for r in rows)
