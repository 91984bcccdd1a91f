"""Repairs of keyed tables from their stored source rows.  All rows are made up for the tests."""

import json
import os
from datetime import datetime
from decimal import Decimal

import pytest

from exportsync.plans import repairs
from exportsync.schemas import TABLE_DDL

T0 = datetime(2025, 1, 1)
T1 = datetime(2026, 3, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(data_dir, request):
    return os.path.join(data_dir, request.param)


def test_odd_source_rows(spark):
    stored = ("p", "a1", Decimal(5), "CLP", "Paid", None, T0)
    raws = [None, "", "[1]", "{'method': 'cash'}", '{"method": "cash"} x', '{"method": null, "status": ""}',
            '{"method": {"b": 1, "a": [true]}, "appointment": 7}', '{"total": "$1.005", "paid_at": "31/02/2024"}']
    frame = spark.createDataFrame([(f"{i}", *stored[1:], raw, T0, T0) for i, raw in enumerate(raws)],
                                  TABLE_DDL["payments"])
    rows = {r.id: r for r in repairs.repaired(frame, "payments").collect()}
    replaced = {i: {x.column: x.text or x.amount or x.at for x in r.replaced} for i, r in rows.items() if r.replaced}
    assert replaced == {"6": {"appointment_id": "7", "method": '{"a":[true],"b":1}'}, "7": {"amount": Decimal(1005)}}
    assert {i for i, r in rows.items() if r.updated_at == T1} == {"6", "7"}
    assert rows["7"].amount == 1005 and rows["7"].currency == "CLP" and rows["7"].paid_at == T0
