"""CSV line splitting and strict numeric parsing.

Spark's CSV reader applies one header to all files and accepts values such as `1d` or `0x1p3` as
numbers, so lines are split and validated here instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
    when,
)

# Matches a decimal with optional sign and exponent, NaN, Inf or -Inf, allowing surrounding spaces.
NUMBER_PATTERN = r"\A *+([+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?|NaN|-?Inf) *+\z"
INTEGER_PATTERN = r"\A *+[+-]?\d{1,18} *+\z"

_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_QUOTED_FIELD_PATTERN = r'(?s)\A"(.*)"\z'
_DECIMAL_LINE_PATTERN = r"\A[0-9.,-]*+\z"


def is_blank(line: Column | str) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return trim(line) == ""


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, stripping enclosing double quotes and keeping quoted commas."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))
    unquoted_fields = transform(
        raw_fields, lambda field: regexp_replace(field, _QUOTED_FIELD_PATTERN, "$1")
    )
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))


def parse_csv_doubles(line: Column) -> Column:
    """Parse a CSV line into an array of doubles, with null for non-numeric fields.

    Nearly all lines contain only plain decimals and take a fast path without per-field validation.
    """
    validated_fields = transform(
        split_csv_line(line), lambda field: when(field.rlike(NUMBER_PATTERN), field)
    )
    fields = when(line.rlike(_DECIMAL_LINE_PATTERN), split(line, ",")).otherwise(
        validated_fields
    )
    return fields.try_cast("array<double>")
