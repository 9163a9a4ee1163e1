"""String helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, btrim, get, lit, octet_length, sha2, when

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
PADDING_PATTERN = r"\p{IsWhite_Space}*+"

SHA256_HEX_LENGTH = 64


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def stripped(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITESPACE))


def short_key(text: Column) -> Column:
    """Build a join key of at most 64 bytes that identifies the full ``text``.

    Strings under 64 bytes are used as is and the rest are hashed with SHA-256, so raw and hashed keys cannot collide.
    """
    return when(octet_length(text) < SHA256_HEX_LENGTH, text).otherwise(sha2(text, 256))


def name_at(names: Sequence[str], index: Column | str) -> Column:
    """Look up the name at the zero-based ``index``."""
    return get(string_array_literal(names), index)


def string_array_literal(values: Sequence[str]) -> Column:
    """Build an ``array<string>`` literal that keeps its type even when empty."""
    return array(*map(lit, values)).cast("array<string>")
