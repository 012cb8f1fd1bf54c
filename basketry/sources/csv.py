"""Typed CSV folders with a header line.

Writing: comma separated, double quotes where needed with doubled inner quotes,
an empty field for null, dates as ``yyyy-MM-dd``, values written exactly (no
trimming of leading or trailing spaces), replacing earlier content.

Reading: the header line is skipped and fields bind by position to a fixed
schema; unparsable or missing fields become null, extra fields are dropped and
the row survives. Quoted line breaks are honoured. An empty field is null while
a quoted empty field (``""``) is the empty string, so both survive a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stands in for a quoted empty field while parsing; never part of real text.
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"

# Rows of a file at most. A file is read by one task, so files must not grow with the table.
ROWS_PER_FILE = 1_000_000

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "mode": "PERMISSIVE",
    "enforceSchema": "true",
    "multiLine": "true",
    "emptyValue": _EMPTY_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Writes ``df`` as a CSV folder with a header, replacing what ``path`` held."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def with_empty_texts(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows parsed with ``READ_OPTIONS``, with the empty string where a quoted empty field stood."""
    return raw.select(
        [
            F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a CSV folder with a header, binding fields by position to ``schema``.

    One task reads a whole file; for large files see ``large_csv``.
    """
    return with_empty_texts(spark.read.schema(schema).options(**READ_OPTIONS).csv(path), schema)
