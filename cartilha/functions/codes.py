"""Decoding and formatting of codes and names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat, create_map, lit, substring, try_element_at


def decode(code: Column, mapping: Mapping) -> Column:
    """Look up a code in a small mapping, returning null if absent. Strings must match exactly."""
    if not mapping:
        return lit(None)
    entries = (lit(item) for entry in mapping.items() for item in entry)
    return try_element_at(create_map(*entries), code)


def decode_prefix(code: Column, length: int, mapping: Mapping[str, str]) -> Column:
    """Look up the prefix of a hierarchical code, returning null if absent."""
    return decode(substring(code, 1, length), mapping)


def code_to_string(code: Column) -> Column:
    """Cast a numeric code to a string without a decimal point or an exponent."""
    return code.cast("bigint").cast("string")


def format_place_label(name: Column, state: Column) -> Column:
    """Format a place as ``Name (ST)``, returning null if either part is null."""
    return concat(name, lit(" ("), state, lit(")"))
