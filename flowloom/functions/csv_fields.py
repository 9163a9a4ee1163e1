"""Column expressions for parsing CSV records whose header can vary by file."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    create_map,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    try_element_at,
    when,
)

from flowloom.functions.text import stripped

# Field values treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "None", "null", "NULL")

# Matches a comma and everything up to the next unquoted comma. An unclosed quote extends to the end of the line.
_CSV_FIELD_PATTERN = r',((?:[^",]++|"[^"]*+"?)*+)'


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, using a plain split for lines without quotes."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape the doubled quotes inside them."""
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    content = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)


def if_present(text: Column, missing: Sequence[str] = MISSING_TOKENS) -> Column:
    """Return ``text``, or null if it is one of the ``missing`` tokens."""
    return when(~text.isin(*missing), text) if missing else text


def parse_header(header: Column, renames: Mapping[str, str]) -> Column:
    """Parse a header line into trimmed column names and apply ``renames``."""
    rename_map = create_map(*(lit(name) for pair in renames.items() for name in pair))
    names = transform(split_fields(header), stripped)
    return transform(
        names, lambda name: coalesce(try_element_at(rename_map, name), name)
    )


def suffix_duplicate_names(names: Column) -> Column:
    """Append ``.1``, ``.2``, etc. to duplicate column names, leaving the first occurrence unchanged."""

    def add_suffix(name: Column, index: Column) -> Column:
        prior_count = size(
            F.filter(F.slice(names, 1, index), lambda other: other == name)
        )
        return when(prior_count > 0, concat_ws(".", name, prior_count)).otherwise(name)

    return transform(names, add_suffix)
