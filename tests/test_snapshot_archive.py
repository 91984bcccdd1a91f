"""The archive of export files keeps the last file of each entity and day."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from exportsync.plans.directory import snapshot_archive


def test_a_later_export_replaces_the_one_of_its_day(spark, sf001, scratch):
    listing = pq.read_table(f"{sf001}/export_files.parquet")
    rows = listing.to_pylist()
    # Made up: more exports on the days of some files, one at the same time under a greater path.
    for i, row in enumerate(rows[:12]):
        later = timedelta(0) if i == 0 else timedelta(seconds=i - 6)
        rows.append(row | {"export_id": 10_000 + i, "path": row["path"] + "~", "modified_at": row["modified_at"] + later})
    pq.write_table(pa.Table.from_pylist(rows, schema=listing.schema), f"{scratch}/export_files.parquet")
    want = {}
    for row in sorted(rows, key=lambda r: (r["modified_at"], r["path"])):
        want[row["entity"], row["modified_at"].date()] = (row["export_id"], row["path"])
    for _ in range(2):
        got = snapshot_archive(spark, scratch).collect()
        assert {(r.entity, r.snapshot_date): (r.export_id, r.path) for r in got} == want and len(got) == len(want)
    assert any(export_id >= 10_000 for export_id, _ in want.values())
