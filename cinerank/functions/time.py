"""Time expressions. Stored times are epoch numbers in mixed units; request and log
times are UTC wall-clock ``timestamp_ntz`` values. Nothing here depends on the session
time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch values at or above this are milliseconds (year 5138 in seconds).
MILLIS_CUTOFF = 100_000_000_000


def epoch_seconds(col: Column, unit: str = "either") -> Column:
    """Epoch seconds, rounded down, from a value in "seconds", in "milliseconds" or in "either"."""
    millis = {"seconds": F.lit(False), "milliseconds": F.lit(True), "either": col >= MILLIS_CUTOFF}[unit]
    return F.when(millis, F.floor(col / 1000)).otherwise(col).cast("bigint")


def yearmonth(seconds: Column) -> Column:
    """``year * 100 + month`` of an epoch-seconds instant in UTC, e.g. 200710."""
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    return (F.year(day) * 100 + F.month(day)).cast("int")


def ntz_epoch_seconds(col: Column) -> Column:
    """Whole epoch seconds of a UTC wall-clock ``timestamp_ntz``."""
    return F.floor(ntz_epoch_millis(col) / 1000).cast("bigint")


def ntz_epoch_millis(col: Column) -> Column:
    """Epoch milliseconds of a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col)
