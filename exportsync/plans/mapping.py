"""Mapping jobs over the export tables of a folder.

Each job reads the raw export cells, names them by header, applies one
column rule or one profile, and returns one row per input row.  None of them
shuffles: the file listing is broadcast and every rule is a column
expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exportsync.functions.amounts import default_amount, locale_amount
from exportsync.functions.dates import standardize_timestamp
from exportsync.functions.ids import row_fingerprint
from exportsync.functions.json import raw_json
from exportsync.operators import headers, profiles
from exportsync.operators.conform import conform_timestamp
from exportsync.plans.inputs import (appointment_records, customer_records, listing,
                                     payment_records)
from exportsync.sources.exports import read_table
from exportsync.sources.store import TableStore
from exportsync.session import run_folder


def normalize_headers(spark: SparkSession, folder: str, hyphen_to_underscore: bool = False) -> DataFrame:
    """Normalised column names of every export file's header line."""
    return headers.normalize_headers(listing(spark, folder), hyphen_to_underscore)


def detect_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Which header of each export file serves each field of its entity."""
    return headers.detect_columns(listing(spark, folder))


def first_nonempty_field(spark: SparkSession, folder: str) -> DataFrame:
    """Per appointment row, the first non-empty value of each alias chain."""
    c = profiles.chain
    return appointment_records(spark, folder).select(
        "export_id", "line_no",
        c("customer", "customer_name").alias("customer_name"),
        c("customer_email", "email").alias("customer_email"),
        c("service", "service_name").alias("service_name"),
        c("status").alias("status"))


def standardize_timestamps(spark: SparkSession, folder: str, source_tz: str = "UTC") -> DataFrame:
    """The appointment date text parsed by the accepted formats."""
    return read_table(spark, folder, "appointment_exports").select(
        "export_id", "line_no", "date", standardize_timestamp("date", source_tz).alias("parsed"))


def natural_key_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Appointment ids, hashed from source text where the export has none."""
    ident, generated = profiles.appointment_natural_id()
    return appointment_records(spark, folder).select(
        "export_id", "line_no", ident.alias("id"), generated.alias("generated"))


def raw_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Each appointment row as key-sorted JSON of its normalised header."""
    return appointment_records(spark, folder).select("export_id", "line_no",
                                                     raw_json("fields").alias("raw"))


def row_fingerprint_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A column-order-independent SHA-1 fingerprint of each appointment row."""
    return appointment_records(spark, folder).select(
        "export_id", "line_no", row_fingerprint("fields").alias("fingerprint"))


AMOUNT_COLUMNS = ("total_amount", "paid_amount", "due_amount")


def standardize_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Payment amount text in the default and in the locale mode."""
    payments = read_table(spark, folder, "payment_exports")
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("text"))
                      for c in AMOUNT_COLUMNS])
    return (payments.select("export_id", "line_no", F.inline(cells))
            .select("export_id", "line_no", "column", "text",
                    default_amount("text").alias("default_value"),
                    locale_amount("text").alias("locale_value")))


# ----------------------------------------------------------------- mappers

def map_appointments_standard(spark: SparkSession, folder: str, source_tz: str = "UTC",
                              hyphen_to_underscore: bool = False) -> DataFrame:
    return profiles.map_appointments_standard(
        appointment_records(spark, folder, hyphen_to_underscore), source_tz)


def map_appointments_compact(spark: SparkSession, folder: str, source_tz: str = "UTC") -> DataFrame:
    return map_appointments_standard(spark, folder, source_tz, hyphen_to_underscore=True)


def map_appointments_fuzzy(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.map_appointments_fuzzy(appointment_records(spark, folder))


def map_appointments_fuzzy_wide(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.map_appointments_fuzzy(appointment_records(spark, folder), wide=True)


def map_customers_standard(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.map_customers_standard(customer_records(spark, folder))


def map_customers_compact(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.map_customers_compact(customer_records(spark, folder, hyphen_to_underscore=True))


def map_customers_fuzzy(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.map_customers_fuzzy(customer_records(spark, folder))


def map_payments_standard(spark: SparkSession, folder: str, source_tz: str = "UTC") -> DataFrame:
    return profiles.map_payments_standard(payment_records(spark, folder), source_tz)


def map_payments_compact(spark: SparkSession, folder: str, source_tz: str = "UTC") -> DataFrame:
    return profiles.map_payments_compact(payment_records(spark, folder, hyphen_to_underscore=True),
                                         source_tz)


def map_payments_fuzzy(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.map_payments_fuzzy(payment_records(spark, folder))


ALIGNED = ("id", "name", "email", "phone", "status")


def align_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows of the three mapper shapes in one batch, by column name;
    columns a shape lacks are null.

    The three shapes are projections of one record frame, so the exports
    are scanned once and each row is unnested into its three shapes.  When
    a column name holds a hyphen the compact shape names columns
    differently, and the shapes are mapped separately and unioned.
    """
    cells = read_table(spark, folder, "customer_exports")
    if any("-" in c for c in cells.columns):
        return _align_by_union(spark, folder)
    records = customer_records(spark, folder)
    shapes = {"standard": profiles.customers_standard_fields(),
              "compact": profiles.customers_compact_fields(),
              "fuzzy": profiles.customers_fuzzy_fields(records)}

    def shape(name: str, fields: dict[str, Column]) -> Column:
        return F.struct(F.lit(name).alias("profile"),
                        *[fields.get(f, F.lit(None).cast("string")).alias(f) for f in ALIGNED])

    return records.select("export_id", "line_no",
                          F.inline(F.array(*[shape(n, c) for n, c in shapes.items()]))).select(
        "profile", "export_id", "line_no", *ALIGNED)


def _align_by_union(spark: SparkSession, folder: str) -> DataFrame:
    shapes = {
        "standard": map_customers_standard(spark, folder),
        "compact": map_customers_compact(spark, folder),
        "fuzzy": map_customers_fuzzy(spark, folder),
    }
    out = None
    for name, df in shapes.items():
        df = df.drop("raw").withColumn("profile", F.lit(name))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out.select("profile", "export_id", "line_no", *ALIGNED)


def conform_to_table(spark: SparkSession, folder: str, source_tz: str = "UTC",
                     rejects_root: str | None = None) -> DataFrame:
    """Fuzzy-mapped appointments with the start text coerced to a timestamp.

    Rows whose start text is neither empty nor parseable are flagged
    ``rejected`` and also written to a rejects table below ``rejects_root``
    (a new folder under the checkpoint root by default).
    """
    conformed = conform_timestamp(map_appointments_fuzzy(spark, folder), "starts_at", source_tz)
    store = TableStore(spark, rejects_root or run_folder(spark, "conform_to_table"))
    store.write("appointment_rejects", conformed.where(F.col("rejected")))
    return conformed.select("export_id", "line_no", "id", "starts_at", "rejected")



# Reference SQL (DuckDB) for two of the jobs above; tests compare with it.

STANDARDIZE_AMOUNTS_SQL = r"""
WITH t AS (
  SELECT export_id, line_no, 'total_amount' AS "column", total_amount AS text FROM payment_exports
  UNION ALL SELECT export_id, line_no, 'paid_amount', paid_amount FROM payment_exports
  UNION ALL SELECT export_id, line_no, 'due_amount', due_amount FROM payment_exports)
SELECT export_id, line_no, "column", text,
  CASE WHEN regexp_full_match(text, '[0-9]+\.?[0-9]*|\.[0-9]+')
       THEN TRY_CAST(text AS DECIMAL(38, 9)) END AS default_value,
  CASE WHEN regexp_full_match(text, '\$?-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)')
       THEN TRY_CAST(replace(replace(text, '$', ''), '.', '') AS DECIMAL(38, 9)) END AS locale_value
FROM t
"""

NORMALIZE_HEADERS_SQL = """
WITH h AS (
  SELECT export_id,
         string_split(CASE WHEN starts_with(header_line, chr(65279)) THEN substr(header_line, 2)
                           ELSE header_line END, ',') AS parts
  FROM export_files),
p AS (SELECT export_id, unnest(parts) AS header, unnest(generate_series(1, len(parts))) AS col_no
      FROM h),
n AS (SELECT export_id, CAST(col_no AS INTEGER) AS col_no, header,
             replace(lower(trim(header)), ' ', '_') AS name FROM p)
SELECT export_id, col_no, header, name,
       col_no = max(col_no) OVER (PARTITION BY export_id, name) AS kept
FROM n
"""

# Appointment cells named by their file's header, as DuckDB SQL: ``names``
# are the normalised header names and ``cells`` the row's cells in file
# order; a name takes the cell at its last position.
_NAMED_APPOINTMENTS_SQL = """
WITH f AS (
  SELECT export_id,
         list_transform(string_split(CASE WHEN starts_with(header_line, chr(65279))
                                          THEN substr(header_line, 2) ELSE header_line END, ','),
                        lambda x: replace(lower(trim(x)), ' ', '_')) AS names
  FROM export_files),
r AS (
  SELECT a.export_id, a.line_no, f.names,
         [a.id, a.customer, a.customer_email, a.service, a."date", a.status, a.staff] AS cells
  FROM appointment_exports a JOIN f USING (export_id))
"""


def _cell_sql(name: str) -> str:
    return (f"CASE WHEN list_contains(names, '{name}') "
            f"THEN cells[len(names) - list_position(list_reverse(names), '{name}') + 1] END")


def _chain_sql(*names: str) -> str:
    return "coalesce(" + ", ".join(f"nullif({_cell_sql(n)}, '')" for n in names) + ")"


FIRST_NONEMPTY_FIELD_SQL = _NAMED_APPOINTMENTS_SQL + f"""
SELECT export_id, line_no,
       {_chain_sql("customer", "customer_name")} AS customer_name,
       {_chain_sql("customer_email", "email")} AS customer_email,
       {_chain_sql("service", "service_name")} AS service_name,
       {_chain_sql("status")} AS status
FROM r
"""

NATURAL_KEY_IDS_SQL = _NAMED_APPOINTMENTS_SQL + f"""
SELECT export_id, line_no,
       coalesce(given, substr(sha1(coalesce(email, '') || '|' || coalesce(start, '') || '|'
                                   || coalesce(service, '')), 1, 16)) AS id,
       given IS NULL AS generated
FROM (SELECT export_id, line_no,
             {_chain_sql("id", "appointment_id")} AS given,
             {_chain_sql("customer_email", "email")} AS email,
             {_chain_sql("date", "start_date", "starts_at")} AS start,
             {_chain_sql("service", "service_name")} AS service
      FROM r)
"""


def _detect_sql(passes: list[list[str]]) -> str:
    picks = []
    for tokens in passes:
        test = " OR ".join(f"contains(x, '{t}')" for t in tokens)
        picks.append(f"list_filter(names, lambda x: {test})[1]")
    return picks[0] if len(picks) == 1 else "coalesce(" + ", ".join(picks) + ")"


DETECT_COLUMNS_SQL = """
WITH f AS (
  SELECT export_id, entity,
         list_transform(string_split(CASE WHEN starts_with(header_line, chr(65279))
                                          THEN substr(header_line, 2) ELSE header_line END, ','),
                        lambda x: replace(lower(trim(x)), ' ', '_')) AS names
  FROM export_files),
d AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT export_id, names, '{field}' AS field, {_detect_sql(passes)} AS header "
    f"FROM f WHERE entity = '{entity}'"
    for entity, fields in headers.DETECT_TOKENS.items() for field, passes in fields.items()) + """)
SELECT export_id, field, header,
       CASE WHEN header IS NOT NULL THEN CAST(list_position(names, header) AS INTEGER) END AS col_no
FROM d
"""

# White space stripped and collapsed before dates are parsed, as a regular
# expression class for DuckDB: the characters Python's str.strip() removes.
_WS_SQL = (r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
           r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")

# The accepted date formats in order, each with the whole-text shape it
# needs, as DuckDB strptime formats.
_DATE_FORMATS_SQL = [
    (r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}", "%d/%m/%Y %H:%M"),
    (r"\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}", "%d-%m-%Y %H:%M"),
    (r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}", "%Y-%m-%d %H:%M:%S"),
    (r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}", "%Y-%m-%d %H:%M"),
    (r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d"),
    (r"\d{1,2}/\d{1,2}/\d{4}", "%d/%m/%Y"),
    (r"\d{1,2}-\d{1,2}-\d{4}", "%d-%m-%Y"),
]

STANDARDIZE_TIMESTAMPS_SQL = f"""
WITH t AS (
  SELECT export_id, line_no, "date",
         regexp_replace(regexp_replace("date", '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g'),
                        '{_WS_SQL}+', ' ', 'g') AS s
  FROM appointment_exports)
SELECT export_id, line_no, "date",
       CASE {" ".join(f"WHEN regexp_full_match(s, '{shape}') THEN try_strptime(s, '{fmt}')"
                      for shape, fmt in _DATE_FORMATS_SQL)} END AS parsed
FROM t
"""

# The fingerprint over every (winning) header name and its stripped cell,
# sorted by name: pairs are sorted as (name, value) structs, so the order is
# by name, not by the "name=value" text.
ROW_FINGERPRINT_IDS_SQL = _NAMED_APPOINTMENTS_SQL + f"""
SELECT export_id, line_no,
       sha1(array_to_string(list_transform(list_sort(pairs), lambda p: p.k || '=' || p.v), '|'))
         AS fingerprint
FROM (SELECT export_id, line_no,
             [{{'k': names[i],
                'v': coalesce(regexp_replace(cells[i], '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g'), 'None')}}
              FOR i IN range(1, len(names) + 1)
              IF i = len(names) - list_position(list_reverse(names), names[i]) + 1] AS pairs
      FROM r)
"""
