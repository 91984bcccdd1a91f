"""Entity mappers: one ``select`` per profile over a record frame.

Profiles differ in how a target field is found:

* ``standard`` and ``compact`` take the first non-empty value of an alias
  chain of exact normalised names (``compact`` also turns '-' into '_' in
  header names and emits fewer fields);
* ``fuzzy`` and ``fuzzy_wide`` detect the header of each field by substring
  tokens in file order and keep the text unconverted.

Ids are kept when present and otherwise derived from row content, so that
reloading a file gives the same ids.  Mappers add no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exportsync.functions.amounts import default_amount, locale_amount
from exportsync.functions.dates import standardize_timestamp
from exportsync.functions.ids import natural_key, row_fingerprint
from exportsync.functions.json import raw_json
from exportsync.functions.text import first_nonempty, is_empty, strip
from exportsync.operators.headers import detect_header, header_passes

ORDER_PASSTHROUGH = ("path", "modified_at")


def field(name: str) -> Column:
    """The cell under normalised header ``name``; null when absent."""
    return F.col("fields").getItem(name)


def chain(*names: str) -> Column:
    """First non-empty cell among the alias chain ``names``, else null."""
    return first_nonempty([field(n) for n in names])


def text_or_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def _finish(records: DataFrame, cols: list[Column], keep_order: bool,
            extra: Sequence[str | Column] = ()) -> DataFrame:
    passed = [c for c in ORDER_PASSTHROUGH if keep_order and c in records.columns]
    return records.select("export_id", "line_no", *cols, *passed, *extra)


def _named(fields: dict[str, Column]) -> list[Column]:
    return [c.alias(n) for n, c in fields.items()]


def _detected(records: DataFrame, entity: str) -> Callable[[str], Column]:
    """The cell under the header that serves a field, null without one.

    Records that carry ``headers`` have had them found once per file; others are searched row by row."""
    def cell(name: str) -> Column:
        header = (F.col("headers")[name] if "headers" in records.columns
                  else detect_header(F.col("names"), header_passes(entity)[name]))
        return F.when(header.isNotNull(), F.col("fields")[header])
    return cell


def fingerprint_if_empty(value: Column) -> Column:
    return F.when(is_empty(value), row_fingerprint("fields")).otherwise(value)


# ---------------------------------------------------------------- appointments

def appointment_start() -> Column:
    """The text that an appointment's start time is parsed from."""
    return chain("date", "start_date", "starts_at")


def appointment_natural_id() -> tuple[Column, Column]:
    """The appointment id and whether it was hashed: id > appointment_id,
    else SHA-1 over email|date|service source text."""
    given = chain("id", "appointment_id")
    hashed = natural_key([text_or_empty(chain("customer_email", "email")),
                          text_or_empty(appointment_start()),
                          text_or_empty(chain("service", "service_name"))])
    return F.coalesce(given, hashed), given.isNull()


def appointments_standard_fields(source_tz: str = "UTC") -> dict[str, Column]:
    """Standard appointment fields: alias chains, parsed start, natural id.

    The start chain picks before parsing, so a '-' in ``date`` hides a later
    alias and gives null.
    """
    ident, _ = appointment_natural_id()
    return {"id": ident, "customer_name": chain("customer", "customer_name"),
            "customer_email": chain("customer_email", "email"),
            "service_name": chain("service", "service_name"),
            "starts_at": standardize_timestamp(appointment_start(), source_tz), "status": chain("status"),
            "raw": raw_json("fields")}


def map_appointments_standard(records: DataFrame, source_tz: str = "UTC",
                              keep_order: bool = False, extra: Sequence[str | Column] = ()) -> DataFrame:
    """Standard appointment profile (see ``appointments_standard_fields``).
    For the compact profile build the records with
    ``hyphen_to_underscore=True``; the mapping is the same."""
    return _finish(records, _named(appointments_standard_fields(source_tz)), keep_order, extra)


def map_appointments_fuzzy(records: DataFrame, wide: bool = False,
                           keep_order: bool = False, extra: Sequence[str] = ()) -> DataFrame:
    """Fuzzy appointment profile: detected headers, start time as text, a
    whole-row fingerprint id when the id is empty.

    ``wide`` finds the email in one pass over a wider token list and strips
    the id before deciding that it is empty.
    """
    found = _detected(records, "appointments")
    email = found("wide_email" if wide else "email")
    ident = fingerprint_if_empty(strip(found("id")) if wide else found("id"))
    return _finish(records, [
        ident.alias("id"),
        found("name").alias("customer_name"),
        email.alias("customer_email"),
        found("service").alias("service_name"),
        found("start").alias("starts_at"),
        found("status").alias("status"),
        raw_json("fields").alias("raw"),
    ], keep_order, extra)


# ------------------------------------------------------------------- customers

def customers_standard_fields() -> dict[str, Column]:
    """Standard customer fields: first and last name joined, status
    'active' when the export has no status column, natural id."""
    name = strip(F.concat(text_or_empty(field("first_name")), F.lit(" "),
                          text_or_empty(field("last_name"))))
    email, phone = field("email"), field("phone")
    ident = F.coalesce(chain("id", "customer_id"),
                       natural_key([text_or_empty(email), name, text_or_empty(phone)]))
    status = F.when(F.array_contains("names", "status"), field("status")).otherwise(F.lit("active"))
    return {"id": ident, "name": name, "email": email, "phone": phone, "status": status,
            "raw": raw_json("fields")}


def customers_compact_fields() -> dict[str, Column]:
    """Compact customer fields: one name column, id from the email alone,
    no status."""
    email = field("email")
    ident = F.coalesce(chain("id", "customer_id"),
                       F.when(~is_empty(email), natural_key([email])))
    return {"id": ident, "name": chain("full_name", "name"), "email": email,
            "phone": chain("phone", "phone_number"), "raw": raw_json("fields")}


def customers_fuzzy_fields(records: DataFrame) -> dict[str, Column]:
    """Fuzzy customer fields: detected headers and a fingerprint id."""
    found = _detected(records, "customers")
    return {"id": fingerprint_if_empty(found("id")),
            **{f: found(f) for f in ("name", "email", "phone", "status")},
            "raw": raw_json("fields")}


def map_customers_standard(records: DataFrame, keep_order: bool = False) -> DataFrame:
    """Standard customer profile (see ``customers_standard_fields``)."""
    return _finish(records, _named(customers_standard_fields()), keep_order)


def map_customers_compact(records: DataFrame, keep_order: bool = False) -> DataFrame:
    """Compact customer profile (see ``customers_compact_fields``)."""
    return _finish(records, _named(customers_compact_fields()), keep_order)


def map_customers_fuzzy(records: DataFrame, keep_order: bool = False) -> DataFrame:
    """Fuzzy customer profile (see ``customers_fuzzy_fields``)."""
    return _finish(records, _named(customers_fuzzy_fields(records)), keep_order)


# -------------------------------------------------------------------- payments

PAYMENT_AMOUNT_ALIASES = ("amount", "price", "total")
PAYMENT_DATE_ALIASES = ("paid_at", "date", "payment_date")


def payments_standard_fields(source_tz: str = "UTC", amount_aliases: Sequence[str] = (),
                             date_aliases: Sequence[str] = (),
                             locale_amounts: bool = False) -> dict[str, Column]:
    """Standard payment fields: alias chains, currency 'CLP' by default,
    parsed date and the amount as text.

    Callers may append aliases to the amount and date chains; with
    ``locale_amounts`` the amount is converted by the locale mode
    (``$``, '.' grouping thousands) instead of staying text.
    """
    appointment_id = chain("appointment_id", "appointment")
    amount_text = chain(*PAYMENT_AMOUNT_ALIASES, *amount_aliases)
    date_text = chain(*PAYMENT_DATE_ALIASES, *date_aliases)
    ident = F.coalesce(chain("id", "payment_id"),
                       natural_key([text_or_empty(appointment_id), text_or_empty(amount_text),
                                    text_or_empty(date_text)]))
    return {"id": ident, "appointment_id": appointment_id,
            "amount": locale_amount(amount_text) if locale_amounts else amount_text,
            "currency": first_nonempty([field("currency")], F.lit("CLP")),
            "status": chain("status", "payment_status"),
            "method": chain("method", "payment_method"),
            "paid_at": standardize_timestamp(date_text, source_tz), "raw": raw_json("fields")}


def map_payments_standard(records: DataFrame, source_tz: str = "UTC",
                          amount_aliases: Sequence[str] = (), date_aliases: Sequence[str] = (),
                          locale_amounts: bool = False, keep_order: bool = False) -> DataFrame:
    """Standard payment profile (see ``payments_standard_fields``)."""
    return _finish(records, _named(payments_standard_fields(
        source_tz, amount_aliases, date_aliases, locale_amounts)), keep_order)


def map_payments_compact(records: DataFrame, source_tz: str = "UTC",
                         keep_order: bool = False) -> DataFrame:
    """Compact payment profile: customer and service names and a numeric
    amount in the default mode."""
    customer = chain("customer", "customer_name")
    amount_text = chain("price", "amount")
    date_text = chain("date", "payment_date")
    ident = F.coalesce(chain("id", "payment_id"),
                       natural_key([text_or_empty(customer), text_or_empty(date_text),
                                    text_or_empty(amount_text)]))
    return _finish(records, [
        ident.alias("id"), customer.alias("customer_name"),
        chain("service", "service_name").alias("service_name"),
        default_amount(amount_text).alias("amount"),
        chain("payment_status", "status").alias("status"),
        standardize_timestamp(date_text, source_tz).alias("paid_at"),
        raw_json("fields").alias("raw"),
    ], keep_order)


def map_payments_fuzzy(records: DataFrame, keep_order: bool = False,
                       extra: Sequence[Column] = ()) -> DataFrame:
    """Fuzzy payment profile: detected headers, every value as text, no
    default currency, a fingerprint id when the id is empty.  ``extra``
    adds columns of the record."""
    found = _detected(records, "payments")
    return _finish(records, [
        fingerprint_if_empty(found("id")).alias("id"),
        *[found(f).alias(f)
          for f in ("appointment_id", "amount", "currency", "status", "method", "paid_at")],
        raw_json("fields").alias("raw"),
    ], keep_order, extra)
