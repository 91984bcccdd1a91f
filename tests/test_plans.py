"""Physical plans: mappers neither shuffle nor call Python, the dedupe
combines map-side, and loads of chosen files push the file ids into the scan."""

import re

import pytest

from exportsync.plans import customers, directory, fetched, history, leads, loads, mapping
from exportsync.sources import listing as L
from exportsync.plans.inputs import listing

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")

MAPPERS = [
    mapping.map_appointments_standard, mapping.map_appointments_fuzzy,
    mapping.map_appointments_fuzzy_wide, mapping.map_customers_standard,
    mapping.map_customers_compact, mapping.map_customers_fuzzy, mapping.map_payments_standard,
    mapping.map_payments_compact, mapping.map_payments_fuzzy, mapping.first_nonempty_field,
    mapping.natural_key_ids, mapping.raw_payload, mapping.row_fingerprint_ids,
    mapping.standardize_timestamps, mapping.standardize_amounts, mapping.normalize_headers,
    mapping.detect_columns, fetched.csv_payload_rows, fetched.json_envelope_rows,
    fetched.map_appointments_api, fetched.canonical_json_values, leads.map_leads,
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", MAPPERS, ids=[j.__name__ for j in MAPPERS])
def test_mappers_neither_shuffle_nor_call_python(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    # The only exchanges are broadcasts of small sides.
    assert not re.search(r"(?<!Broadcast)Exchange", plan), plan
    assert not [n for n in PYTHON_NODES if n in plan], plan


@pytest.mark.parametrize("job", [mapping.map_appointments_fuzzy, mapping.map_appointments_fuzzy_wide,
                                 mapping.map_customers_fuzzy, mapping.map_payments_fuzzy, mapping.align_batches])
def test_headers_are_found_once_and_not_for_each_row(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    above_scan = plan.split("Join")[0] if "Join" in plan else plan
    assert "Contains(" not in above_scan and "contains(" not in above_scan.lower(), plan


def test_dedupe_combines_before_the_shuffle(spark, sf001):
    plan = plan_of(loads.dedupe_last_wins(spark, sf001))
    assert "partial_max_by" in plan
    assert plan.count("ENSURE_REQUIREMENTS") == 1, plan


def maps_after_dedupe(plan):
    """Whether the JSON of rows is made only after the last row of each id was chosen."""
    above, below = plan.split("partial_max_by", 1)
    return "StructsToJson" not in below and "max_by" in above


def test_retention_maps_only_the_last_rows(spark, sf001):
    assert maps_after_dedupe(plan_of(customers.customer_retention(spark, sf001)))


def test_retention_holds_only_the_columns_it_needs_while_choosing(spark, sf001):
    plan = plan_of(customers.customer_retention(spark, sf001))
    chosen = re.search(r"partial_max_by\(struct\(([^)]*)\)", plan)[1]
    assert re.findall(r"(\w+)#", chosen) == ["customer_email", "start"], chosen


def test_dedupe_maps_only_the_last_rows(spark, sf001):
    assert maps_after_dedupe(plan_of(loads.dedupe_last_wins(spark, sf001)))


def test_overlapping_exports_map_only_the_last_rows(spark, sf001, monkeypatch):
    plans = []
    keep = loads.cut_lineage
    monkeypatch.setattr(loads, "cut_lineage", lambda df: plans.append(plan_of(df)) or keep(df))
    loads.overlapping_exports_recent_bookings(spark, sf001)
    assert len(plans) == 1 and maps_after_dedupe(plans[0])


def test_upsert_maps_only_the_last_rows(spark, sf001, monkeypatch):
    plans = []
    load = loads.load_table
    monkeypatch.setattr(loads, "load_table",
                        lambda *args, **named: plans.append(plan_of(args[4])) or load(*args, **named))
    loads.upsert(spark, sf001)
    assert len(plans) == 1 and maps_after_dedupe(plans[0])


def test_payments_are_matched_without_working_out_keys_twice(spark, sf001):
    plan = customers.payment_appointments(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    # Conditions would repeat what the columns already hold; only appointments without an id are dropped by one.
    conditions = [c for c in re.findall(r"(?:Filter|Join) .*", plan) if "map_from" in c or "regexp_replace" in c]
    assert len(conditions) == 1 and conditions[0].count("regexp_replace") == 1, conditions
    chosen = re.findall(r"max_by\(struct\(([^)]*)\)", plan)
    assert len(chosen) == 2 and not [c for c in chosen if "path" in c], chosen


def test_history_reads_each_state_for_one_load_only(spark, sf001, monkeypatch):
    plans = []
    write = history.BucketTable.write
    monkeypatch.setattr(history.BucketTable, "write",
                        lambda table, rows, version: plans.append(plan_of(rows)) or write(table, rows, version))
    history.booking_history(spark, sf001)
    first, late = plans
    assert "Exchange" not in first and "Aggregate" not in first, first
    assert re.search(r"PartitionFilters: \[[^\]]*recent", first), first
    assert re.search(r"PartitionFilters: \[[^\]]*NOT recent", late), late


def test_newest_files_are_pushed_into_the_scan(spark, sf001):
    chosen = L.latest_snapshot(listing(spark, sf001))
    plan = plan_of(directory.newest_rows(spark, sf001, "customers", chosen))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(export_id", plan), plan
