"""Text expressions for comma-separated reading lines.

Lines are split on every comma with no quoting rules: quote characters,
blanks and a trailing carriage return are data and stay in the fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtrail.schema import HEADER_FIRST_FIELD

# A decimal number: optional sign, digits with an optional point and fraction
# (or a point followed by digits), optional exponent, nothing else.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def fields_of(line: Column | str) -> Column:
    """Split a line on every comma, keeping empty and trailing fields."""
    return F.split(F.col(line) if isinstance(line, str) else line, ",", -1)


def n_fields(fields: Column | str) -> Column:
    """Number of fields; an empty line has one, a null line has none."""
    c = F.col(fields) if isinstance(fields, str) else fields
    return F.coalesce(F.size(c), F.lit(0))


def field(fields: Column | str, pos: int) -> Column:
    """Field at 0-based position `pos`, or null when the line is shorter."""
    c = F.col(fields) if isinstance(fields, str) else fields
    return F.get(c, pos)


def is_header(first_field: Column | str) -> Column:
    """A header line is one whose first field is exactly the word year."""
    c = F.col(first_field) if isinstance(first_field, str) else first_field
    return c == F.lit(HEADER_FIRST_FIELD)


def is_decimal(text: Column | str) -> Column:
    """True when the whole text is a decimal number (NaN and infinities are not)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_value(text: Column | str, what: str = "value") -> Column:
    """The text read as a double; an unreadable text fails the task.

    Use it only on rows that passed every filter, so a bad value in a row the
    job does not use never stops it.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(is_decimal(c), c.cast("double")).otherwise(
        F.raise_error(F.concat(F.lit(f"unreadable {what}: "), F.coalesce(c, F.lit("<null>"))))
    )


def strip_trailing_cr(text: Column | str) -> Column:
    """Remove trailing carriage returns left by Windows line ends."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(c, "\r+$", "")
