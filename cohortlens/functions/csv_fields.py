"""Helpers for parsing CSV lines and escaping fields."""

import csv
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.cells import strip

# Matches a quoted field (where "" is an escaped quote) or an unquoted field. Possessive
# quantifiers keep the regex engine from overflowing the stack on long member lists.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
# The percent sign must come last to avoid double decoding.
_ESCAPES = {",": "2C", "\r": "0D", "\n": "0A", "%": "25"}


def split_fields(line: Column, sep: str = ",", strip_last: bool = False) -> Column:
    """Split a line at every separator, ignoring quoting.

    If ``strip_last`` is set, strip the surrounding whitespace from the last field.
    """
    if strip_last:
        last_field = F.substring_index(line, sep, -1)
        line = F.concat(
            F.left(line, F.length(line) - F.length(last_field)), strip(last_field)
        )
    # Spark skips the regex engine when the separator is a single literal character.
    return F.split(line, sep if sep in (",", ";", "\t") else rf"\Q{sep}\E")


def count_fields(line: Column) -> Column:
    """Count the fields in an unquoted line. A blank line counts as one field."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))) + 1


def is_well_quoted(line: Column, min_fields: int = 1) -> Column:
    """Check that a line has enough fields and each quoted field ends at its closing quote."""
    return line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{min_fields - 1},}}+\z")


def split_quoted_fields(line: Column) -> Column:
    """Split a correctly quoted line into fields, preserving the quotes."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1)


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape doubled quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def escape_field(text: Column) -> Column:
    """Escape text for use as an unquoted CSV field. The inverse is ``unescape_field``.

    Commas and line breaks are percent-encoded, as is any percent sign that could be mistaken for
    an escape sequence. All other text is unchanged.
    """
    text = F.regexp_replace(text, f"%(?={'|'.join(_ESCAPES.values())})", "%25")
    for character, code in list(_ESCAPES.items())[:-1]:
        text = F.replace(text, F.lit(character), F.lit(f"%{code}"))
    return text


def escape_name(name: str) -> str:
    """Escape a header name using the same rules as ``escape_field``."""
    escape_pattern = rf"[,\r\n]|%(?={'|'.join(_ESCAPES.values())})"
    return re.sub(escape_pattern, lambda match: f"%{_ESCAPES[match[0]]}", name)


def unescape_field(field: Column) -> Column:
    """Decode a field encoded by ``escape_field``."""
    for character, code in _ESCAPES.items():
        field = F.replace(field, F.lit(f"%{code}"), F.lit(character))
    return field


def parse_header(header: str | None, quoted: bool = True) -> list[str]:
    """Parse the column names in a header line. None (an empty file) yields an empty list."""
    if header is None:
        return []
    return next(csv.reader([header])) if quoted else header.split(",")


def find_columns(names: Sequence[str], columns: Sequence[str | int]) -> list[int]:
    """Resolve ``columns``, given by name or position, to field indices."""
    for column in columns:
        if isinstance(column, str) and column not in names:
            raise ValueError(
                f"The header has no column {column!r}; it begins with {names[:8]}."
            )
    return [
        names.index(column) if isinstance(column, str) else column for column in columns
    ]
