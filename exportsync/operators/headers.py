"""Header jobs: normalised names per position, and detected fields per file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exportsync.functions.text import normalize_name, remove_bom

# Substring tokens that detect a field's header, per entity.  A field is
# served by the first header, in file order, that contains any token of a
# pass; a later pass is tried only when no header matches an earlier one.
DETECT_TOKENS: dict[str, dict[str, list[list[str]]]] = {
    "appointments": {
        "id": [["appointment_id", "appointmentid", "booking_id", "bookingid", "id"]],
        "name": [["name", "customer", "cliente"]],
        "email": [["email"], ["correo"]],
        "service": [["service", "servicio"]],
        "start": [["start", "fecha", "date", "hora", "start_time"]],
        "status": [["status", "estado"]],
    },
    "customers": {
        "id": [["customer_id", "id"]],
        "name": [["name", "customer", "cliente"]],
        "email": [["email", "correo"]],
        "phone": [["phone", "telefono", "tel"]],
        "status": [["status", "estado"]],
    },
    "payments": {
        "id": [["payment_id", "id"]],
        "appointment_id": [["appointment_id", "appointmentid", "booking_id", "bookingid"]],
        "amount": [["amount", "total", "monto"]],
        "currency": [["currency", "moneda"]],
        "status": [["status", "estado"]],
        "method": [["method", "metodo"]],
        "paid_at": [["date", "paid_at", "fecha"]],
    },
}

# The wider variant finds the email in one pass over these tokens.
WIDE_EMAIL_TOKENS = ["email", "correo", "e-mail", "mail"]


def header_passes(entity: str) -> dict[str, list[list[str]]]:
    """Token passes of each field of an entity, the appointments' ``wide_email`` included."""
    wide = {"wide_email": [WIDE_EMAIL_TOKENS]} if entity == "appointments" else {}
    return DETECT_TOKENS[entity] | wide


def _contains_any(tokens: list[str]):
    return lambda n: reduce(lambda a, b: a | b, [n.contains(t) for t in tokens])


def detect_header(names: Column, passes: list[list[str]]) -> Column:
    """First name in file order containing any token of the first pass that
    matches; null when no pass matches."""
    picks = [F.get(F.filter(names, _contains_any(tokens)), 0) for tokens in passes]
    return picks[0] if len(picks) == 1 else F.coalesce(*picks)


def detected_headers(names: Column, entity: str) -> Column:
    """The header that serves each field of an entity, as a struct; work this
    out once per file and carry it to the file's rows."""
    return F.struct(*[detect_header(names, passes).alias(f) for f, passes in header_passes(entity).items()])


def known_headers(names: list[str], entity: str) -> Column:
    """``detected_headers`` of names known before the query runs, as literals."""
    def first(passes: list[list[str]]) -> str | None:
        return next((n for tokens in passes for n in names if any(t in n for t in tokens)), None)
    return F.struct(*[F.lit(first(passes)).cast("string").alias(f) for f, passes in header_passes(entity).items()])


def normalize_headers(listing: DataFrame, hyphen_to_underscore: bool = False) -> DataFrame:
    """One row per (export_id, col_no) of each file's header line.

    ``header`` is the part as in the file (BOM removed), ``name`` its
    normalised form and ``kept`` false when a later position of the same
    file has the same name.  Works per file, with no shuffle.
    """
    parts = F.split(remove_bom(F.col("header_line")), ",", -1)
    files = (listing.select("export_id", parts.alias("parts"))
             .withColumn("names", F.transform("parts", lambda p: normalize_name(p, hyphen_to_underscore))))
    n = F.size("names")
    entries = F.transform(
        "parts",
        lambda p, i: F.struct(
            (i + 1).alias("col_no"), p.alias("header"), F.col("names")[i].alias("name"),
            ((i + 1) == n - F.array_position(F.reverse("names"), F.col("names")[i]) + 1)
            .alias("kept")))
    return (files.select("export_id", F.inline(entries))
            .select("export_id", F.col("col_no").cast("int"), "header", "name", "kept"))


def detect_columns(listing: DataFrame) -> DataFrame:
    """One row per (export_id, field) of the file's entity: the header that
    serves the field (null if none) and its 1-based position."""
    names = F.transform(F.split(remove_bom(F.col("header_line")), ",", -1),
                        lambda p: normalize_name(p))
    files = listing.select("export_id", "entity", names.alias("names"))
    per_entity = None
    for entity, fields in DETECT_TOKENS.items():
        arr = F.array(*[F.struct(F.lit(f).alias("field"),
                                 detect_header(F.col("names"), passes).alias("header"))
                        for f, passes in fields.items()])
        per_entity = (F.when(F.col("entity") == entity, arr) if per_entity is None
                      else per_entity.when(F.col("entity") == entity, arr))
    out = files.select("export_id", "names", F.inline(per_entity))
    return out.select("export_id", "field", "header",
                      F.when(F.col("header").isNotNull(),
                             F.array_position("names", F.col("header")).cast("int"))
                      .alias("col_no"))
