"""Parse dirty text into typed values. Invalid input returns null and never raises, regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nanvl,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType

PLAIN_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"
ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The quantifiers are possessive so that a field of any length matches without recursion.
_QUOTED_FIELD = '"(?:[^"]++|"")*+"'


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike `$`, the end anchor does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_digits(text: Column, min_digits: int = 1, max_digits: int = 9) -> Column:
    """Parse a string of `min_digits` to `max_digits` digits as an integer."""
    return when(
        matches_fully(text, f"[0-9]{{{min_digits},{max_digits}}}"), text.try_cast("int")
    )


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional minus sign and fraction as a double. 'NaN' and exponents return null."""
    return when(matches_fully(text, PLAIN_DECIMAL), text.try_cast("double"))


def parse_double(value: Column) -> Column:
    """Parse a double in any notation Spark supports, converting NaN to null."""
    return nanvl(value.try_cast("double"), lit(None))


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Truncate a plain decimal to an integer type ('3.0' becomes 3), returning null on overflow."""
    return when(
        matches_fully(text, PLAIN_DECIMAL),
        substring_index(text, ".", 1).try_cast(data_type),
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return when(matches_fully(text, ISO_DATE), text.try_cast("date"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a CSV field as the given data type."""
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    if isinstance(data_type, DoubleType):
        return parse_decimal(text)
    if isinstance(data_type, DateType):
        return parse_iso_date(text)
    return text.try_cast(data_type)


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def ends_inside_quotes(line: Column) -> Column:
    """Return whether a CSV record's first line ends inside a quoted field. Only a leading quote opens a field."""
    return matches_fully(
        line, f'(?:(?:{_QUOTED_FIELD}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+'
    )


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of unquoted fields.

    `from_csv` needs the field count in advance and treats missing fields as empty, so it cannot check a line's field
    count against the header.
    """

    def unquote(field: Column) -> Column:
        inner = field.substr(lit(2), length(field) - 2)
        return when(
            matches_fully(field, _QUOTED_FIELD), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_FIELD}|[^,]*),"), 1
    )
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )
