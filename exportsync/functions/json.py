"""JSON renderings of rows and values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from exportsync.functions.text import col_


def raw_json(fields: Column | str) -> Column:
    """The whole source row as a JSON object: every key of a key-sorted map,
    a missing cell written as ''.  Non-ASCII text is kept."""
    return F.to_json(F.transform_values(col_(fields), lambda k, v: F.coalesce(v, F.lit(""))))


def sorted_map_json(fields: Column | str) -> Column:
    """JSON object of a map whose entries are first sorted by key."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(col_(fields)))))


def variant_text(v: Column) -> Column:
    """A JSON value as text: strings as their text, numbers and booleans as
    JSON, objects and arrays as JSON with keys sorted at every depth, and
    JSON null (or a missing value) as null."""
    is_string = F.schema_of_variant(v) == F.lit("STRING")
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
            .when(is_string, F.variant_get(v, "$", "string"))
            .otherwise(F.to_json(v)))
