"""Column expressions for parsing hand-made text: CSV lines, posted bodies and feature strings.

Everything here builds native Spark expressions, so parsing runs inside whole-stage codegen with
no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# An optionally signed decimal: digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# An optionally signed decimal with an optional exponent, as feature strings allow.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Outer white space, carriage returns, tabs and line feeds included (Java's \s).
_OUTER_SPACE = r"^\s+|\s+\z"


def strip(col: Column) -> Column:
    """Remove outer white space of every kind; `trim` alone removes only spaces."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def split_fields(col: Column, sep: str = ",") -> Column:
    """Split at a separator and strip every field."""
    return F.transform(F.split(col, sep), strip)


def as_integer(col: Column) -> Column:
    """The field as bigint when it is an integer in range, else null."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("bigint"))


def as_decimal(col: Column) -> Column:
    """The field as double when it is a plain decimal number, else null."""
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))
