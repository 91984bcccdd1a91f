"""Spark jobs against their reference SQL, run by DuckDB over the same tables."""

import glob
import os
from datetime import timezone
from decimal import Decimal

import duckdb
import pytest

from exportsync.plans import directory, mapping, reports

CASES = [
    (reports.entity_counts, reports.ENTITY_COUNTS_SQL),
    (reports.recent_appointments, reports.RECENT_APPOINTMENTS_SQL),
    (reports.recent_payments, reports.RECENT_PAYMENTS_SQL),
    (reports.recent_customers, reports.RECENT_CUSTOMERS_SQL),
    (reports.run_ledger, reports.RUN_LEDGER_SQL),
    (reports.recent_runs, reports.RECENT_RUNS_SQL),
    (mapping.standardize_amounts, mapping.STANDARDIZE_AMOUNTS_SQL),
    (mapping.normalize_headers, mapping.NORMALIZE_HEADERS_SQL),
    (mapping.first_nonempty_field, mapping.FIRST_NONEMPTY_FIELD_SQL),
    (mapping.natural_key_ids, mapping.NATURAL_KEY_IDS_SQL),
    (mapping.detect_columns, mapping.DETECT_COLUMNS_SQL),
    (mapping.standardize_timestamps, mapping.STANDARDIZE_TIMESTAMPS_SQL),
    (mapping.row_fingerprint_ids, mapping.ROW_FINGERPRINT_IDS_SQL),
    (directory.latest_snapshot, directory.LATEST_SNAPSHOT_SQL),
    (directory.snapshot_since, directory.SNAPSHOT_SINCE_SQL),
]


def norm(v):
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def rows_of(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "../odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, scale, job, sql):
    folder = os.path.normpath(os.path.join(sf001, "..", scale.replace("../", "")))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{f}'")
    want = rows_of(con.execute(sql).fetchall())
    got = rows_of(job(spark, folder).collect())
    assert got == want
