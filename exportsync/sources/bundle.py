"""Rows from user code, routed to appointments, customers and payments.

A user source may hand back what it fetched in three shapes: a list (all
appointments), a pair (appointments, customers) or a mapping naming up to
three entities.  ``route_bundle`` turns any of these, or one DataFrame with
an ``entity`` column, into a ``dict`` of DataFrames keyed by entity.

``bundle_source`` lets user code run on executors as a Spark data source: the
user function is called once per partition (for example one per site or
per page of an API) and yields ``(entity, record)`` pairs; records become
key-sorted JSON text, ready for the mappers.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

ENTITIES = ("appointments", "customers", "payments")


def route_bundle(bundle) -> dict[str, DataFrame]:
    """A bundle as ``{entity: DataFrame}``; empty entities are left out."""
    if isinstance(bundle, DataFrame):
        if "entity" in bundle.columns:
            return {e: bundle.where(F.col("entity") == e).drop("entity") for e in ENTITIES}
        return {"appointments": bundle}
    if isinstance(bundle, Mapping):
        unknown = set(bundle) - set(ENTITIES)
        if unknown:
            raise ValueError(f"unknown entities in bundle: {sorted(unknown)}")
        return {k: v for k, v in bundle.items() if v is not None}
    if isinstance(bundle, tuple):
        if len(bundle) != 2:
            raise ValueError("a tuple bundle is (appointments, customers)")
        return {k: v for k, v in zip(("appointments", "customers"), bundle) if v is not None}
    if isinstance(bundle, list) and bundle and all(isinstance(b, DataFrame) for b in bundle):
        out = bundle[0]
        for b in bundle[1:]:
            out = out.unionByName(b, allowMissingColumns=True)
        return {"appointments": out}
    raise TypeError("a bundle is a DataFrame, a list, a pair or a mapping")


class _Partition(InputPartition):
    def __init__(self, value):
        super().__init__(value)


class _Reader(DataSourceReader):
    def __init__(self, fetch: Callable[[object], Iterator[tuple[str, dict]]],
                 partitions: Sequence[object]):
        self.fetch = fetch
        self.parts = list(partitions)

    def partitions(self):
        return [_Partition(p) for p in self.parts]

    def read(self, partition):
        try:
            for entity, record in self.fetch(partition.value):
                if entity not in ENTITIES:
                    raise ValueError(f"unknown entity {entity!r}")
                yield entity, record_json(record), None
        except Exception as error:
            yield None, None, f"{partition.value}: {type(error).__name__}: {error}"


def bundle_source(fetch: Callable[[object], Iterator[tuple[str, dict]]],
                  partitions: Sequence[object] = (None,), name: str = "booking_bundle"
                  ) -> type[DataSource]:
    """A data source whose partitions are read by ``fetch(partition)`` on executors.

    A partition that fails ends with a row that only has ``failure``; the others go on.  Pass the
    source to ``spark.dataSource.register`` and read it with
    ``spark.read.format(name).load()``.  The class is made here, around the
    function, so that it reaches the executors together with it.
    """
    class BundleSource(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return "entity string, record string, failure string"

        def reader(self, schema):
            return _Reader(fetch, partitions)

    return BundleSource


def name_lists(bundle) -> dict[str, list]:
    """The record lists of a bundle of plain Python values, by entity (see the module's text)."""
    if isinstance(bundle, Mapping):
        return {e: bundle[e] for e in ENTITIES if isinstance(bundle.get(e), list)}
    if len(bundle) == 2 and all(isinstance(part, list) for part in bundle):
        return dict(zip(ENTITIES, bundle))
    return {"appointments": list(bundle)}


# Marks decimals in JSON text until their quotes are removed.
_DECIMAL = uuid.uuid4().hex


def record_json(record: Mapping) -> str:
    """A record as key-sorted JSON text; decimals are numbers with all their digits."""
    text = json.dumps(record, ensure_ascii=False, sort_keys=True,
                      default=lambda x: f"{_DECIMAL}{x}" if isinstance(x, Decimal) else str(x))
    return re.sub(f'"{_DECIMAL}([^"]*)"', r"\1", text)


def source_records(results: DataFrame, read: Callable[[object], object], column: str) -> DataFrame:
    """``results`` with ``records``, what the user function ``read`` makes of ``column`` on executors.

    ``read`` gets one value and returns a bundle, or None when the source failed; then ``records``
    is null.  A source whose function raises has failed too, and ``failure`` says why; the others
    go on.  Each record has its entity, its place in its list and its JSON text.  Values that are
    no objects are no records.
    """
    def records(value):
        try:
            bundle = None if value is None else read(value)
            return None if bundle is None else ([
                (entity, i, record_json(record)) for entity, rows in name_lists(bundle).items()
                for i, record in enumerate(rows) if isinstance(record, Mapping)], None)
        except Exception as error:
            return None, f"{type(error).__name__}: {error}"

    shape = "struct<records: array<struct<entity: string, item_no: bigint, record: string>>, failure: string>"
    return results.withColumn("_read", F.udf(records, shape)(column)).select(
        *results.columns, "_read.records", "_read.failure")


def records_as_columns(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn JSON ``record`` text into string columns by name (missing -> null)."""
    doc = F.try_parse_json("record")
    return records.select(*[c for c in records.columns if c != "record"],
                          *[F.try_variant_get(doc, f"$.{c}", "string").alias(c) for c in columns],
                          "record")
