"""Raw order export lines: parsing with the fixed orders schema and validation.

The input holds one row per physical line (``file_path``, ``line_no``, ``line``).
Every step is a per-row expression, so files of any number and size parse in
parallel with no shuffle; a line never needs its neighbours.

Parsing keeps every data line and nulls fields that do not parse. Validation
names the first failed check of a line:

* ``field_count`` - the line has other than five fields;
* ``missing_key`` - ``order_id``, ``user_id`` or ``product_id`` is empty;
* ``bad_quantity`` - quantity is not an optional minus and digits in 32-bit range;
* ``bad_date`` - the date is not exactly ``yyyy-MM-dd`` naming a real day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions import csv_fields as cf

ORDER_FIELDS = ["order_id", "user_id", "product_id", "quantity", "order_date"]
PARSED_COLUMNS = ["file_path", "line_no", *ORDER_FIELDS]

# Validation checks in the order they are applied.
CHECKS = ["field_count", "missing_key", "bad_quantity", "bad_date"]


def split_lines(raw: DataFrame) -> DataFrame:
    """Data lines only (header line 1 and empty lines dropped), with raw fields and their count.

    The fields come out of a one-element ``explode``: filters on values derived
    from them (such as a failure reason) cannot be pushed below a generator, so
    the optimizer does not copy the field-splitting expression into each of them
    and every line is split once.
    """
    clean = raw.withColumn("_text", cf.without_carriage_return("line"))
    data = clean.where((F.col("line_no") > 1) & (F.col("_text") != ""))
    split = data.select(*raw.columns, F.explode(F.array(cf.split_fields("_text"))).alias("_fields"))
    return split.withColumn("_n_fields", F.size("_fields"))


def _typed(split: DataFrame) -> DataFrame:
    fields = F.col("_fields")
    quantity_text = cf.field(fields, 4)
    date_text = cf.field(fields, 5)
    return split.select(
        "*",
        cf.field(fields, 1).alias("order_id"),
        cf.field(fields, 2).alias("user_id"),
        cf.field(fields, 3).alias("product_id"),
        cf.parse_int(quantity_text).alias("quantity"),
        cf.parse_iso_date(date_text).alias("order_date"),
    )


def _reason() -> F.Column:
    c = F.col
    return (
        F.when(c("_n_fields") != 5, F.lit("field_count"))
        .when(
            c("order_id").isNull() | c("user_id").isNull() | c("product_id").isNull(),
            F.lit("missing_key"),
        )
        .when(c("quantity").isNull(), F.lit("bad_quantity"))
        .when(c("order_date").isNull(), F.lit("bad_date"))
    )


def checked_lines(raw: DataFrame) -> DataFrame:
    """Every data line with its parsed fields, the stored ``line`` and its failure ``reason`` (null if valid)."""
    typed = _typed(split_lines(raw))
    return typed.select(*PARSED_COLUMNS, "line", _reason().alias("reason"))


def parse_order_lines(raw: DataFrame) -> DataFrame:
    """One row per data line: ``file_path``, ``line_no`` and the five parsed order fields."""
    return _typed(split_lines(raw)).select(*PARSED_COLUMNS)


def quarantine(checked: DataFrame) -> DataFrame:
    """Failing lines of :func:`checked_lines`: ``file_path``, ``line_no``, ``line``, ``reason``."""
    return checked.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")


def valid(checked: DataFrame) -> DataFrame:
    """Passing lines of :func:`checked_lines` with their parsed fields."""
    return checked.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def lines_of_files(files: DataFrame, path_column: str = "file_path", text_column: str = "text") -> DataFrame:
    """Whole files as ``(file_path, line_no, line)`` rows; lines end at ``\\n``."""
    pieces = files.select(
        path_column, F.posexplode(F.split(F.col(text_column), "\n")).alias("pos", "line")
    )
    return pieces.select(
        F.col(path_column).alias("file_path"),
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "line",
    )


def export_day(file_path: str) -> Column:
    """The date in the first path part of the form ``dt=yyyy-MM-dd``; null if there is none, or no such day."""
    return cf.parse_iso_date(F.regexp_extract(file_path, r"(?:\A|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(?=/|\z)", 1))


def lines_by_export_day(raw: DataFrame) -> DataFrame:
    """Data lines of every export file, valid and quarantined, with its export day; without data lines, zeros."""
    checked = checked_lines(raw).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.count("reason").alias("quarantined")
    )
    files = raw.select("file_path").distinct().join(checked, "file_path", "left").na.fill(0, ["lines", "quarantined"])
    return files.select(
        export_day("file_path").alias("export_day"),
        "file_path",
        "lines",
        (F.col("lines") - F.col("quarantined")).alias("valid"),
        "quarantined",
    )
