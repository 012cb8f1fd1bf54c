"""Splitting one raw CSV line into typed order fields with built-in expressions.

Fields are separated by commas outside double quotes; a quoted field loses its
quotes and a doubled quote inside becomes one. Possessive quantifiers keep the
regular expression linear, however long a quoted field is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.functions.text import as_column

# One field per match over the line with a comma put in front: the comma, then
# either a quoted field or any run of non-commas. A quote that is never closed takes
# in the rest of the line. Every match consumes its comma, so no match is empty and an
# empty first field is kept.
FIELD = r'\G,("(?:[^"]++|"")*+(?:"[^,]*+|\z)|[^,]*+)'

# An optional minus and ASCII digits.
INTEGER_TEXT = r"\A-?[0-9]+\z"

# Exactly four, two and two ASCII digits separated by hyphens.
ISO_DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def without_carriage_return(line: str | Column) -> Column:
    """The line without one trailing carriage return (part of a CR LF break)."""
    return F.regexp_replace(as_column(line), r"\r\z", "")


def split_fields(line: str | Column) -> Column:
    """Raw fields of a CSV line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), as_column(line)), F.lit(FIELD), 1)


def unquote(field: Column) -> Column:
    """A quoted field without its quotes and with doubled quotes made single."""
    quoted = field.rlike(r'(?s)\A".*"\z')
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def field(fields: Column, position: int) -> Column:
    """The unquoted field at 1-based ``position``, null when missing or empty."""
    raw = F.try_element_at(fields, F.lit(position))
    return F.nullif(unquote(raw), F.lit(""))


def parse_int(text: Column) -> Column:
    """The 32-bit integer written as an optional minus and digits, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_iso_date(text: Column) -> Column:
    """The date written exactly as ``yyyy-MM-dd`` naming a real calendar day, else null."""
    return F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
