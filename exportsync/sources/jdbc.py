"""Upsert a batch into a relational table over JDBC.

The batch is written in parallel to a staging table (``batchsize`` rows per
statement, one connection per partition), then one ``MERGE`` statement moves
it into the target inside a single transaction, so a failure leaves nothing
of the batch committed.  The staging table is dropped afterwards.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame


def merge_statement(table: str, staging: str, key: str, columns: Sequence[str],
                    update_columns: Sequence[str]) -> str:
    """``MERGE`` from staging into the target: listed columns overwritten on
    a match (nulls included) and ``updated_at`` set; new keys inserted with
    both audit times.  The two parameters are the run time."""
    sets = ", ".join(f"{c} = s.{c}" for c in update_columns)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {table} t USING {staging} s ON t.{key} = s.{key} "
            f"WHEN MATCHED THEN UPDATE SET {sets}, updated_at = ? "
            f"WHEN NOT MATCHED THEN INSERT ({cols}, created_at, updated_at) "
            f"VALUES ({vals}, ?, ?)")


def jdbc_upsert(batch: DataFrame, url: str, table: str, key: str,
                update_columns: Sequence[str], run_ts: datetime,
                properties: Mapping[str, str] | None = None, batchsize: int = 500,
                partitions: int | None = None) -> int:
    """Upsert ``batch`` (one row per key) into ``table``; returns the number
    of rows merged."""
    spark = batch.sparkSession
    props = dict(properties or {})
    staging = f"{table}_stage_{uuid.uuid4().hex[:8]}"
    out = batch if partitions is None else batch.repartition(partitions)
    (out.write.format("jdbc").option("url", url).option("dbtable", staging)
     .option("batchsize", batchsize).options(**props).mode("overwrite").save())
    jvm = spark._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.prepareStatement(merge_statement(table, staging, key, batch.columns,
                                                     update_columns))
        ts = jvm.java.sql.Timestamp.valueOf(run_ts.strftime("%Y-%m-%d %H:%M:%S.%f"))
        for i in (1, 2, 3):
            stmt.setTimestamp(i, ts)
        merged = stmt.executeUpdate()
        conn.commit()
        return merged
    except Exception:
        conn.rollback()
        raise
    finally:
        try:
            conn.setAutoCommit(True)
            conn.createStatement().execute(f"DROP TABLE {staging}")
        finally:
            conn.close()
