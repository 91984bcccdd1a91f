"""Record frames: export cells keyed by their file's normalised header.

An export table holds the cells of each data line by position
(``export_id, line_no, c1 … cN``); the file listing holds each file's raw
header line.  A *record frame* joins the two once and carries per row

* ``names``  the file's normalised header names in file order,
* ``fields`` a map from normalised name to cell, keys sorted in code-point
  order; when two positions share a name the last position wins; a missing
  cell of a short line is null,

plus ``export_id``, ``line_no`` and, when a listing is given, ``path`` and
``modified_at`` for ordering.  With an entity it also carries ``headers``, the
header that serves each of the entity's fields, found once per file.  Every mapper is then one ``select`` over this
frame, evaluated inside whole-stage code generation with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exportsync.functions.text import normalize_name, remove_bom
from exportsync.operators.headers import detected_headers, known_headers

KEY_COLUMNS = ("export_id", "line_no")
ORDER_COLUMNS = ("modified_at", "path", "export_id", "line_no")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def header_names(header_line: Column | str, hyphen_to_underscore: bool = False) -> Column:
    """Normalised names of a raw header line: one BOM removed, split at commas."""
    line = F.col(header_line) if isinstance(header_line, str) else header_line
    parts = F.split(remove_bom(line), ",", -1)
    return F.transform(parts, lambda p: normalize_name(p, hyphen_to_underscore))


def winning_layout(names: Column) -> Column:
    """``array<struct<name, pos>>`` of the positions that win their name
    (the last position of each name), sorted by name."""
    n = F.size(names)
    entries = F.transform(names, lambda x, i: F.struct(x.alias("name"), (i + 1).alias("pos")))
    last = F.filter(
        entries,
        lambda e: e["pos"] == n - F.array_position(F.reverse(names), e["name"]) + 1)
    return F.array_sort(last)


def fields_map(layout: Column, cells: Column) -> Column:
    """Map from name to the cell at its winning position (null beyond the row)."""
    return F.map_from_entries(
        F.transform(layout, lambda e: F.struct(e["name"].alias("key"),
                                               F.get(cells, e["pos"] - 1).alias("value"))))


def cell_columns(cells: DataFrame) -> list[str]:
    return [c for c in cells.columns if c not in KEY_COLUMNS]


def file_layouts(listing: DataFrame, hyphen_to_underscore: bool = False) -> DataFrame:
    """One row per file: export_id, path, modified_at, names and layout."""
    names = header_names("header_line", hyphen_to_underscore)
    return (listing
            .select("export_id", "path", "modified_at", names.alias("names"))
            .withColumn("layout", winning_layout(F.col("names"))))


def records_by_header(cells: DataFrame, listing: DataFrame,
                      hyphen_to_underscore: bool = False, entity: str | None = None,
                      keep_cells: bool = False) -> DataFrame:
    """Record frame of export cells named by each file's own header line.

    Files of one entity may use different header layouts; each row is named
    by its file's header, so layouts can be mixed in one scan.  The listing
    has one row per file and is broadcast when its size allows.  ``keep_cells``
    adds the columns of the cells as the struct ``cells``.
    """
    cols = cell_columns(cells)
    rows = cells.select(*KEY_COLUMNS, F.array(*[F.col(c) for c in cols]).alias("_cells"),
                        *([F.struct(*cols).alias("cells")] if keep_cells else []))
    files = file_layouts(listing, hyphen_to_underscore)
    found = ["cells"] if keep_cells else []
    if entity:
        files = files.withColumn("headers", detected_headers(F.col("names"), entity))
        found.append("headers")
    return (rows.join(files, "export_id")
            .select("export_id", "line_no", "path", "modified_at", "names", *found,
                    fields_map(F.col("layout"), F.col("_cells")).alias("fields")))


def records_by_columns(cells: DataFrame, listing: DataFrame | None = None,
                       hyphen_to_underscore: bool = False, entity: str | None = None) -> DataFrame:
    """Record frame of export cells named by the table's own column names.

    Used for exports whose header is fixed.  With a listing, each row also
    gets its file's path and modification time (null when the file is not
    listed), which orders rows for last-row-wins.
    """
    cols = cell_columns(cells)
    names = [c.strip().lower().replace(" ", "_") for c in cols]
    if hyphen_to_underscore:
        names = [n.replace("-", "_") for n in names]
    # The names are known before the query runs, so rows only fill in their cells.
    winners = sorted(dict(zip(names, cols)).items())
    fields = F.map_from_arrays(F.lit([n for n, _ in winners]), F.array(*[F.col(c) for _, c in winners]))
    rows = cells.select(*KEY_COLUMNS, fields.alias("fields"))
    if listing is not None:
        files = listing.select("export_id", "path", "modified_at")
        rows = rows.join(files, "export_id", "left")
    else:
        rows = (rows.withColumn("path", F.lit(None).cast("string"))
                .withColumn("modified_at", F.lit(None).cast("timestamp")))
    found = [known_headers(names, entity).alias("headers")] if entity else []
    return rows.select("export_id", "line_no", "path", "modified_at", F.lit(names).alias("names"), *found, "fields")


def export_order() -> Column:
    """Export order of a row: file modification time, path, file, line."""
    return F.struct(*[F.col(c) for c in ORDER_COLUMNS])
