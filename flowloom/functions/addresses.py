"""Column expressions for normalizing host addresses and deriving keys from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    conv,
    lit,
    md5,
    regexp_replace,
    replace,
    substring,
)

from flowloom.functions.text import PADDING_PATTERN, stripped
from flowloom.names import MISSING_TEXT

NODE_ID_HEX_DIGITS = 15
NO_SUBNET_KEY = "0.0.0"

# Matches a decimal integer of any length. Captures the minus sign (omitted for zero) and the digits
# without leading zeros.
_INTEGER_PATTERN = (
    rf"{PADDING_PATTERN}(?:\+|-(?=0++(?!\d))|(-))?(?:0(?=\d))*+(\d++){PADDING_PATTERN}"
)
_SUBNET_PREFIX_PATTERN = (
    rf"(?s)\A{_INTEGER_PATTERN}\.{_INTEGER_PATTERN}\.{_INTEGER_PATTERN}(?:\..*)?\z|\A.*"
)


def clean_address(address: Column | str) -> Column:
    """Trim the address and map all nulls to a single placeholder host."""
    return coalesce(stripped(address), lit(MISSING_TEXT))


def node_id(address: Column | str) -> Column:
    """Derive a 60-bit ID from the prefix of the address's MD5 hash, stable across windows, splits and datasets."""
    return conv(substring(md5(address), 1, NODE_ID_HEX_DIGITS), 16, 10).cast("long")


def subnet_key(address: Column | str) -> Column:
    """Return the first three dot-separated integers of an address, or ``0.0.0`` if they cannot be parsed."""
    key = regexp_replace(address, _SUBNET_PREFIX_PATTERN, "$1$2.$3$4.$5$6")
    return replace(key, lit(".."), lit(NO_SUBNET_KEY))
