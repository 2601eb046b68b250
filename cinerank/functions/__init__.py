"""Column expressions shared by the operators. All are built-in Spark SQL functions,
so they stay inside whole-stage code generation."""

from cinerank.functions.numbers import parse_decimal, parse_whole
from cinerank.functions.text import java_string_hash, java_trim, split_java_list, split_keep_empty
from cinerank.functions.time import epoch_seconds, ntz_epoch_millis, ntz_epoch_seconds, yearmonth

__all__ = [
    "epoch_seconds", "java_string_hash", "java_trim", "ntz_epoch_millis",
    "ntz_epoch_seconds", "parse_decimal", "parse_whole", "split_java_list", "split_keep_empty",
    "yearmonth",
]
