"""Fetched HTTP bodies: CSV exports, JSON envelopes and admin pages.

A body table holds ``(body_id, url, fetched_at, content_type, body binary)``.
CSV bodies are split into records and cells by Java regular expressions,
inside the JVM and per row, so any number of bodies parse in parallel with
no Python worker.  JSON bodies are parsed once into Spark's ``variant`` type
and unnested with ordinary array functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exportsync.functions.json import variant_text
from exportsync.functions.text import normalize_name, remove_bom
from exportsync.sources.exports import fields_map, winning_layout

# CSV grammar (comma separator, '"' quotes, '""' an escaped quote inside
# quotes, quoted line breaks kept).  Possessive quantifiers keep the regex
# engine from backtracking over long quoted values.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}[^,\r\n"]*+|[^,\r\n]*+)'
RECORD_PATTERN = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r\n|\n|\r|\z)"
FIELD_PATTERN = rf",({_FIELD})"  # for a record with a comma before it
_UNQUOTE = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'


def body_text(body: Column) -> Column:
    """Body bytes as text: invalid UTF-8 replaced by U+FFFD, one BOM removed."""
    return remove_bom(F.make_valid_utf8(body.cast("string")))


def has_type(content_type: Column, kind: str) -> Column:
    return F.lower(F.trim(F.split(content_type, ";")[0])) == kind


def unquote(cell: Column) -> Column:
    """A raw CSV field without its quotes and with '""' read as '"'."""
    inner = F.regexp_extract(cell, _UNQUOTE, 1)
    trail = F.regexp_extract(cell, _UNQUOTE, 2)
    return F.when(cell.rlike(_UNQUOTE), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), trail)) \
        .otherwise(cell)


def csv_records(text: Column) -> Column:
    """Non-blank raw records of CSV text, in order."""
    return F.filter(F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1), lambda r: r != "")


def csv_cells(record: Column) -> Column:
    """The cells of one raw CSV record."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1), unquote)


def _csv_texts(bodies: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Text of every body labelled CSV that is not HTML."""
    return (bodies.where(has_type(F.col("content_type"), "text/csv"))
            .select("body_id", *carry, body_text(F.col("body")).alias("_text"))
            .where(~F.col("_text").startswith("<")))


def csv_payload_rows(bodies: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per non-blank record of each CSV body:
    ``(body_id, *carry, row_no, cells)``; row 0 is the header.

    Bodies labelled CSV whose text starts with '<' are HTML (a login page,
    say) and give no rows.
    """
    csv = _csv_texts(bodies, carry)
    records = csv.select("body_id", *carry,
                         F.posexplode(csv_records(F.col("_text"))).alias("row_no", "_rec"))
    return records.select("body_id", *carry, F.col("row_no").cast("bigint"),
                          csv_cells(F.col("_rec")).alias("cells"))


def csv_named_rows(bodies: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Data records of every CSV body named by the body's own header record:
    ``(body_id, *carry, row_no, names, fields)`` with ``row_no > 0``.

    The header is split and its winning layout resolved once per body,
    before the records are exploded, so no join brings a header to its rows
    and a body with many records costs one header parse.
    """
    recs = _csv_texts(bodies, carry).select("body_id", *carry,
                                            csv_records(F.col("_text")).alias("_recs"))
    named = (recs.withColumn("names", F.transform(csv_cells(F.get(F.col("_recs"), 0)),
                                                  lambda c: normalize_name(c)))
             .withColumn("_layout", winning_layout(F.col("names"))))
    rows = named.select("body_id", *carry, "names", "_layout",
                        F.posexplode("_recs").alias("row_no", "_rec")).where(F.col("row_no") > 0)
    return rows.select("body_id", *carry, F.col("row_no").cast("bigint"), "names",
                       fields_map(F.col("_layout"), csv_cells(F.col("_rec"))).alias("fields"))


# JSON as the standard has it; Spark's reader is laxer by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_single_value(text: Column) -> Column:
    """Whether the text is one whole JSON value.  Spark stops reading where a value ends, so
    text after that only shows when the value has to be the single element of an array."""
    return F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)) == 1


def object_members(text: Column) -> Column:
    """Members of a JSON object as text by name; null for invalid JSON and for other values.

    Nested values are JSON with sorted keys.  Missing text stays missing; of members with one
    name, the last counts where the session allows them (see ``allow_repeated_members``).
    """
    inside = F.from_json(F.concat(F.lit('{"body":'), text, F.lit("}")), "body variant", STRICT_JSON).body
    members = F.try_variant_get(inside, "$", "map<string,variant>")
    return F.when(is_single_value(text), F.transform_values(members, lambda name, v: variant_text(v)))


def allow_repeated_members(spark: SparkSession) -> None:
    """Let objects repeat a member; the last one counts.  Spark has no option of the reader for it."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def envelope_items(text: Column) -> Column:
    """The elements of a top-level array, or of the ``data`` array of a top-level object.

    Each element is a variant of its own, so a body may be larger than one variant holds.  The
    body is read as a member of an object and as the only element of an array: only a single
    whole value fits into both.
    """
    inside = F.concat(F.lit('{"body":'), text, F.lit("}"))
    top = F.from_json(inside, "body array<variant>", STRICT_JSON).body
    data = F.from_json(inside, "body struct<data: array<variant>>", STRICT_JSON).body.data
    return F.when(is_single_value(text), F.coalesce(top, data))


def json_items(bodies: DataFrame) -> DataFrame:
    """Items of JSON envelopes: ``(body_id, url, fetched_at, item_no, item)`` with ``item`` a
    variant (SQL null for a JSON null element).  Invalid JSON has none.  Of members with one name,
    the last counts."""
    allow_repeated_members(bodies.sparkSession)
    text = F.make_valid_utf8(F.col("body").cast("string"))
    return (bodies.where(has_type(F.col("content_type"), "application/json"))
            .select("body_id", "url", "fetched_at", F.posexplode(envelope_items(text)).alias("item_no", "_item"))
            .select("body_id", "url", "fetched_at", F.col("item_no").cast("bigint"),
                    F.when(~F.is_variant_null("_item"), F.col("_item")).alias("item")))


def json_envelope_rows(bodies: DataFrame) -> DataFrame:
    """Items of JSON bodies as JSON text, one row per item."""
    return json_items(bodies).select("body_id", "item_no", F.to_json("item").alias("item"))


def member(item: Column, name: str) -> Column:
    """A member of a JSON object: SQL null when missing, a variant null when
    JSON null."""
    return F.try_variant_get(item, f"$.{name}", "variant")


def id_text(v: Column) -> Column:
    """An id as text: numbers in plain decimal, strings as they are."""
    plain = F.try_variant_get(v, "$", "decimal(38,9)").cast("string")
    return F.when(F.schema_of_variant(v).isin("DOUBLE", "FLOAT") & plain.isNotNull(),
                  F.regexp_replace(plain, r"\.?0+$", "")).otherwise(variant_text(v))


def keyed(items: DataFrame) -> DataFrame:
    """Items (as from ``json_items``) that are non-empty objects with a
    non-null ``id`` member, with ``id`` as text.  Ids "" and 0 are kept."""
    is_object = F.schema_of_variant("item").startswith("OBJECT")
    ident = member(F.col("item"), "id")
    non_empty = F.size(F.coalesce(F.try_variant_get("item", "$", "map<string,variant>"),
                                  F.create_map().cast("map<string,variant>"))) > 0
    return (items.where(F.col("item").isNotNull() & is_object & non_empty
                        & ident.isNotNull() & ~F.is_variant_null(ident))
            .withColumn("id", id_text(ident)))


def keyed_items(bodies: DataFrame) -> DataFrame:
    """Items of JSON bodies that carry an id (see ``keyed``)."""
    return keyed(json_items(bodies))


APPOINTMENT_MEMBERS = ("customer_name", "customer_email", "service_name", "starts_at", "status")


def map_items(items: DataFrame) -> DataFrame:
    """Appointments from keyed JSON items by same-named members; start
    unparsed; ``raw`` the item as JSON."""
    item = F.col("item")
    return keyed(items).select(
        "body_id", "item_no", "fetched_at", "url", "id",
        *[variant_text(member(item, m)).alias(m) for m in APPOINTMENT_MEMBERS],
        F.to_json(item).alias("raw"), F.col("item").alias("_item"))


def map_appointments_api(bodies: DataFrame) -> DataFrame:
    """Appointments from the items of JSON bodies (see ``map_items``)."""
    return map_items(json_items(bodies))


def hash_part(v: Column) -> Column:
    """A member as hashed text: missing is '', JSON null is 'None'."""
    return (F.when(v.isNull(), F.lit("")).when(F.is_variant_null(v), F.lit("None"))
            .otherwise(variant_text(v)))


def backfill_ids(mapped: DataFrame) -> DataFrame:
    """Fill ids that are null or '' with 16 hex digits of SHA-1 over
    customer_email|starts_at|service_name of the item; adds ``filled``."""
    item = F.col("_item")
    text = F.concat_ws("|", *[hash_part(member(item, m))
                              for m in ("customer_email", "starts_at", "service_name")])
    missing = F.col("id").isNull() | (F.col("id") == "")
    return (mapped.withColumn("filled", missing)
            .withColumn("id", F.when(missing, F.substring(F.sha1(text), 1, 16)).otherwise(F.col("id"))))


def canonical_json_values(bodies: DataFrame) -> DataFrame:
    """Every member of every object item as text, nested values as JSON with
    keys sorted at every depth."""
    members = F.try_variant_get("item", "$", "map<string,variant>")
    return (json_items(bodies).where(F.col("item").isNotNull())
            .select("body_id", "item_no", F.explode(members).alias("member", "_v"))
            .select("body_id", "item_no", "member", variant_text(F.col("_v")).alias("value")))
