"""Trimming and strict typed parsing of delimited text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, stripped from both ends of a field: blanks, tabs, CR, LF and other controls.
_CONTROLS = "".join(chr(i) for i in range(0x21))
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def trim_controls(col: Column) -> Column:
    """Strip characters U+0000 to U+0020 from both ends; inner text is untouched.

    ``btrim`` with a character set is a plain scan, much cheaper than a regex.
    """
    return F.btrim(col, F.lit(_CONTROLS))


def parse_long(col: Column) -> Column:
    """A base-10 integer fitting 64 bits, else NULL (no fractions, exponents or blanks)."""
    return F.when(col.rlike(_INTEGER), col.try_cast("bigint"))


def parse_decimal(col: Column) -> Column:
    """A plain decimal number such as ``3``, ``3.0`` or ``3.5``, else NULL."""
    return F.when(col.rlike(_DECIMAL), col.try_cast("double"))


def field(parts: Column, i: int) -> Column:
    """The ``i``-th (0-based) field of a split array, trimmed; NULL when absent."""
    return trim_controls(F.get(parts, i))
