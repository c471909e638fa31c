"""The landing folder of price files, as a listing table and a table of text lines.

A landing folder is described by two DataFrames:

* ``files``: one row per directory entry (``file_id, file_name, folder, size_bytes, modified_at``);
* ``lines``: the text of every file, one row per line (``file_id, line_no, line``), ``line_no`` from 1.

:func:`csv_folder.landing_from_folder` builds the same pair from a real folder. Everything below is a
join, a filter or a projection of these two tables, so a folder with millions of files parses in
parallel: no file is read on the driver, and a file's header reaches its lines through a join on
``file_id``. The per-file header table is broadcast when the number of selected files is below a
measured limit; beyond it the join shuffles.

Selection rule: ``file_name`` matches the unanchored, case-sensitive regular
expression ``.csv`` (any character, then ``csv``: ``a.csv.bak``, ``a_csv.txt`` and ``a (1).csv``
match, ``A.CSV`` does not), the name does not start with ``_`` or ``.``, and the file is not empty.

Parsing rule: line 1 is the header; every later line that is not empty once a trailing carriage
return is removed is a data line. Fields split on commas without quoting and are matched to the
header by name; unknown columns are dropped, absent ones and the missing fields of a short line are
null. ``''``, ``NaN`` and ``N/A`` are null. A data line is rejected, with the first reason that
applies, when it has more fields than its header (``too_many_fields``), when its date is not empty
and not a valid ``yyyy-MM-dd`` calendar date (``bad_date``), or when a price or volume is not empty,
``NaN`` or ``N/A`` and not a decimal number (an integer for volume) (``bad_number``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.joins import BROADCAST_ROW_LIMIT
from quotemill.schemas import BAR_COLUMNS

DEFAULT_FOLDER = "landing/prices/"
"""Folder of the price files within the landing area."""

PRICE_FILE_PATTERN = ".csv"
"""Regular expression a price file name must contain (unanchored, case-sensitive)."""

STANDARD_HEADER = list(BAR_COLUMNS)
"""The header of a standard price file: date, open, high, low, close, volume, Name."""

NULL_TOKENS = ["", "NaN", "N/A"]
"""Field values that stand for a missing value."""

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"

REJECT_TOO_MANY_FIELDS = "too_many_fields"
REJECT_BAD_DATE = "bad_date"
REJECT_BAD_NUMBER = "bad_number"


def strip_carriage_return(text: Column) -> Column:
    """The text without one trailing carriage return."""
    return F.regexp_replace(text, "\r\\z", "")


def is_price_file(name: Column, size: Column, pattern: str = PRICE_FILE_PATTERN) -> Column:
    """Whether the price load selects a file of this name and size."""
    return name.rlike(pattern) & ~name.startswith("_") & ~name.startswith(".") & (size > 0)


def listing(files: DataFrame, folder: str = DEFAULT_FOLDER, pattern: str = PRICE_FILE_PATTERN) -> DataFrame:
    """Entries of ``folder`` (not recursive) with a ``selected`` flag for the price load.

    Columns: file_id, file_name, size_bytes, modified_at, selected.
    """
    chosen = is_price_file(F.col("file_name"), F.col("size_bytes"), pattern)
    return files.where(F.col("folder") == F.lit(folder)).select(
        "file_id", "file_name", "size_bytes", "modified_at", F.coalesce(chosen, F.lit(False)).alias("selected")
    )


def selected_files(files: DataFrame, folder: str = DEFAULT_FOLDER, pattern: str = PRICE_FILE_PATTERN) -> DataFrame:
    """The entries the price load reads (file_id, file_name, size_bytes, modified_at)."""
    return listing(files, folder, pattern).where(F.col("selected")).drop("selected")


def first_files(selected: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` selected files by ``file_name`` in binary (UTF-8 byte) order, with ``rank``.

    ``orderBy(...).limit(n)`` plans as a per-partition top-``n`` followed by one merge of at most
    ``n`` rows per partition, so the ranking never gathers the whole listing in one task.
    """
    top = selected.orderBy(F.col("file_name").asc(), F.col("file_id").asc()).limit(n)
    ranked = Window.orderBy(F.col("file_name").asc(), F.col("file_id").asc())
    return top.withColumn("rank", F.row_number().over(ranked).cast("int"))


def _few_files(selected: DataFrame) -> bool:
    return selected.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT


def headers(selected: DataFrame, lines: DataFrame, few_files: bool | None = None) -> DataFrame:
    """Header of each selected file: file_id, file_name, header, columns, and per standard column
    its 1-based position in ``columns`` (0 when absent) as ``pos_<name>``.

    ``few_files`` says whether the selected files are few enough to broadcast (counted when not given).
    """
    if few_files is None:
        few_files = _few_files(selected)
    chosen = selected.select("file_id", "file_name")
    first = lines.where(F.col("line_no") == 1).select(
        "file_id", strip_carriage_return(F.col("line")).alias("header")
    )
    ids = chosen.select("file_id")
    found = first.join(F.broadcast(ids) if few_files else ids, "file_id")
    layout = chosen.join(found, "file_id", "left")
    layout = layout.withColumn("columns", F.split(F.col("header"), ",", -1))
    return layout.select(
        "file_id",
        "file_name",
        "header",
        "columns",
        F.size("columns").alias("n_header"),
        *[F.array_position(F.col("columns"), F.lit(c)).cast("int").alias(f"pos_{c}") for c in BAR_COLUMNS],
    )


def header_layouts(selected: DataFrame, lines: DataFrame) -> DataFrame:
    """How each selected file's header compares with the standard one.

    Columns: file_name, header, columns, standard, missing, extra. ``missing`` and ``extra`` are in
    binary order; names compare exactly, so ``name`` is extra and ``Name`` missing.
    """
    standard = F.array(*[F.lit(c) for c in STANDARD_HEADER])
    cols = F.coalesce(F.col("columns"), F.array().cast("array<string>"))
    return headers(selected, lines).select(
        "file_name",
        "header",
        "columns",
        (cols == standard).alias("standard"),
        F.array_sort(F.array_except(standard, cols)).alias("missing"),
        F.array_sort(F.array_except(cols, standard)).alias("extra"),
    )


def _null_token(value: Column) -> Column:
    return F.when(~value.isin(NULL_TOKENS), value)


def parse(selected: DataFrame, lines: DataFrame) -> DataFrame:
    """Every data line of the selected files, typed by its file's header, with a reject reason.

    Columns: file_id, file_name, line_no, line, the seven bar columns and ``reason`` (null for a line
    that loads). The header table is joined to the lines on ``file_id``.
    """
    few_files = _few_files(selected)
    layout = headers(selected, lines, few_files).drop("header", "columns")
    if few_files:
        layout = F.broadcast(layout)
    text = strip_carriage_return(F.col("line"))
    data = lines.where(F.col("line_no") > 1).withColumn("text", text).where(F.col("text") != "")
    rows = data.join(layout, "file_id").withColumn("fields", F.split(F.col("text"), ",", -1))
    # Each step is its own projection, so that every value is computed once per line: the raw field
    # by header position, then null tokens, then the validity test, then the typed value.
    rows = rows.withColumns({f"raw_{c}": F.get(F.col("fields"), F.col(f"pos_{c}") - 1) for c in BAR_COLUMNS})
    rows = rows.withColumns({f"val_{c}": _null_token(F.col(f"raw_{c}")) for c in BAR_COLUMNS})
    patterns = {"date": DATE_TEXT, "volume": INTEGER_TEXT, **{c: DECIMAL_TEXT for c in ("open", "high", "low", "close")}}
    rows = rows.withColumns({f"ok_{c}": F.col(f"val_{c}").rlike(p) for c, p in patterns.items()})
    typed = {
        "date": F.when(F.col("ok_date"), F.try_to_date(F.col("raw_date"), "yyyy-MM-dd")),
        "volume": F.when(F.col("ok_volume"), F.col("val_volume").try_cast("bigint")),
        **{c: F.when(F.col(f"ok_{c}"), F.col(f"val_{c}").try_cast("double")) for c in ("open", "high", "low", "close")},
    }
    rows = rows.withColumns({f"typed_{c}": v for c, v in typed.items()})
    raw_date = F.col("raw_date")
    bad_date = raw_date.isNotNull() & (raw_date != "") & F.col("typed_date").isNull()
    bad_number = F.lit(False)
    for c in ("open", "high", "low", "close", "volume"):
        bad_number = bad_number | (F.col(f"val_{c}").isNotNull() & F.col(f"typed_{c}").isNull())
    reason = (
        F.when(F.size("fields") > F.col("n_header"), F.lit(REJECT_TOO_MANY_FIELDS))
        .when(bad_date, F.lit(REJECT_BAD_DATE))
        .when(bad_number, F.lit(REJECT_BAD_NUMBER))
    )
    typed_rows = rows.select(
        "file_id",
        "file_name",
        "line_no",
        "line",
        *[F.col(f"typed_{c}").alias(c) for c in BAR_COLUMNS if c != "Name"],
        F.col("val_Name").alias("Name"),
        reason.alias("reason"),
    )
    # Passing the typed row through a generator keeps later filters on ``reason`` above the
    # projections: pushed below them, a filter would be rewritten in terms of the raw fields and
    # evaluate each of them once per reference.
    return typed_rows.select(F.inline(F.array(F.struct(*typed_rows.columns))))


def parsed_bars(parsed: DataFrame) -> DataFrame:
    """Lines of :func:`parse` that load: file_name, line_no and the seven bar columns."""
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *BAR_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines of :func:`parse` that do not load: file_name, line_no, line (unchanged), reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
