"""Strict parsing of untrusted numeric text; a bad value becomes NULL, never an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_whole(col: Column) -> Column:
    """A whole number that fits in 64 bits, else NULL."""
    return F.when(col.rlike(_WHOLE), col.try_cast("bigint"))


def parse_decimal(col: Column) -> Column:
    """A finite decimal number, else NULL."""
    value = F.when(col.rlike(_DECIMAL), col.try_cast("double"))
    return F.when(value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf")), value)
