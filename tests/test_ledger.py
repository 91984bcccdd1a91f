"""Run ledger fold, batch and stream."""

from datetime import datetime

from exportsync.plans.ledger import fold_run_events

EV = "run_id bigint, job_name string, status string, at timestamp, row_count bigint, error string"


def events(spark):
    t = lambda m: datetime(2025, 1, 1, 0, m)
    return spark.createDataFrame([
        (1, "bookings", "running", t(0), None, None),
        (1, "bookings", "success", t(5), None, None),
        (1, "bookings", "success", t(5), None, None),
        (2, "sheets", "running", t(1), None, None),
        (2, "sheets", "success", t(9), 4, None),
        (2, "sheets", "error", t(9), None, "boom"),
        (3, "sheets", "running", t(2), None, None),
        (4, "bookings", "success", t(7), 3, None),
    ], EV)


def test_fold(spark):
    got = {r.id: r for r in fold_run_events(events(spark)).collect()}
    assert (got[1].status, got[1].row_count) == ("success", 0)
    assert (got[2].status, got[2].error, got[2].row_count) == ("error", "boom", None)
    assert (got[3].status, got[3].finished_at) == ("running", None)
    assert got[4].started_at is None and got[4].row_count == 3
