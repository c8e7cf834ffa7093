"""Strict parsers for text fields. Malformed values become null instead of raising."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "::"

# Spark's casts also accept tabs, 'NaN', '1d' and hex floats, so validate the format first.
_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def split_fields(line: Column | str, separator: str = SEPARATOR) -> Column:
    """Split a line into fields on a literal separator. Quotes get no special handling."""
    return F.split(line, re.escape(separator))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed ASCII integer that fits `data_type`, allowing space padding."""
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse Unix epoch seconds. The 32-bit limit rejects timestamps exported in milliseconds."""
    return parse_integer(text, "int").cast("bigint")


def parse_decimal(text: Column) -> Column:
    """Parse a finite number with optional sign, decimal point, exponent and space padding."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def parse_text(text: Column) -> Column:
    """Return the text unchanged, or null for an empty field."""
    return F.when(text != "", text)
