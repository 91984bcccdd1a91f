"""Retention, payments and their appointments, booking history and outages against plain versions.

Rows that the tests build are made up.
"""

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from exportsync.plans import customers, history, outages
from exportsync.plans.reports import run_ledger

SEEN = history.SEEN_DDL


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(data_dir, request):
    return os.path.join(data_dir, request.param)


def given(text):
    text = (text or "").strip()
    return None if text in ("", "-") else text


def test_payments_match_complete_rows_only(spark):
    ddl, day = "id string, email string, service string, at timestamp", datetime(2025, 3, 4, 10)
    appointments = [("a", "eva@x.example", "Kayak ", day), ("b", None, "p2", day),
                    ("c", "-", "kayak", day), ("d", "bo@x.example", "", day), ("e", "bo@x.example", "kayak", None)]
    payments = [("p1", " EVA@x.example", "kayak", day), ("p2", None, "p2", day), ("p3", "", "kayak", day),
                ("p4", "bo@x.example", None, day), ("p5", "bo@x.example", "kayak", None)]
    rows = customers.match_payments(spark.createDataFrame(payments, ddl), spark.createDataFrame(appointments, ddl)).collect()
    assert {tuple(r) for r in rows} == {("p1", 1, "a"), *((f"p{i}", 0, None) for i in range(2, 6))} and len(rows) == 5


def outages_of(runs):
    out, jobs = set(), defaultdict(list)
    for run in runs:
        if run["started_at"]:
            jobs[run["job_name"]].append(run)
    for job, past in jobs.items():
        past.sort(key=lambda x: (x["started_at"], x["id"]))
        series, success = [], None
        for run in [*past, None]:
            if run and run["status"] != "success":
                series.append(run)
                continue
            if series:
                errors = [x["error"] for x in series if x["status"] == "error"]
                out.add((job, series[0]["id"], series[0]["started_at"], len(series), success,
                         run and run["finished_at"], errors[-1] if errors else None))
            series, success = [], run and run["finished_at"]
    return out


def test_sync_outages(spark, folder):
    rows = outages.sync_outages(spark, folder).collect()
    want = outages_of([r.asDict() for r in run_ledger(spark, folder).collect()])
    assert {tuple(r) for r in rows} == want and len(rows) == len(want) > 0


def test_outages_over_many_days(spark):
    r = random.Random(5)
    runs = []
    for i in range(400):
        at = datetime(2025, 1, 1) + timedelta(hours=r.randrange(900))
        status = r.choice(["success", "error", "error", "running"])
        runs.append((i, r.choice(["sheets", "Sheets", "bookings"]), status, r.choice([at, at, at, None]),
                     None if status == "running" else at + timedelta(minutes=5), None,
                     r.choice([None, f"e{i}"]) if status == "error" else None))
    ddl = ("id bigint, job_name string, status string, started_at timestamp, finished_at timestamp, "
           "row_count bigint, error string")
    frame = spark.createDataFrame(runs, ddl)
    want = outages_of([x.asDict() for x in frame.collect()])
    assert {tuple(x) for x in outages.outages(frame).collect()} == want
