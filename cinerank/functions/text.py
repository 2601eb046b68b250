"""String expressions: Java-style trimming, splitting, tokenizing and hashing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's String.trim removes every code point up to U+0020 (controls and space) at both ends.
_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# Search tokens: maximal runs of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def java_trim(col: Column) -> Column:
    """Trim leading and trailing code points <= U+0020, as Java's ``String.trim``."""
    return F.regexp_replace(col, _EDGE_CONTROLS, "")


def split_keep_empty(col: Column, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty fields, including a trailing empty one."""
    return F.split(col, re.escape(delimiter), -1)


def split_java_list(col: Column, delimiter: str = ",") -> Column:
    """Split like Java's ``String.split``: interior empty items stay, trailing ones go.

    An empty text gives one empty item and a text made only of delimiters gives none.
    """
    d = re.escape(delimiter)
    return (F.when(col.rlike(rf"^({d})+\z"), F.array().cast("array<string>"))
            .otherwise(F.split(F.regexp_replace(col, rf"({d})+\z", ""), d, -1)))


def java_string_hash(col: Column) -> Column:
    """Java's ``String.hashCode``: h = 31 * h + c over UTF-16 code units, as a signed int.

    The fold runs in bigint modulo 2^32 and is made signed at the end.
    """
    hexed = F.hex(F.encode(col, "UTF-16BE"))
    n_units = (F.length(hexed) / 4).cast("int")
    units = F.when(n_units > 0, F.transform(
        F.sequence(F.lit(0), n_units - 1),
        lambda i: F.conv(F.substring(hexed, i * 4 + 1, F.lit(4)), 16, 10).cast("bigint"),
    )).otherwise(F.array().cast("array<bigint>"))
    folded = F.aggregate(units, F.lit(0).cast("bigint"),
                         lambda h, c: F.pmod(h * 31 + c, F.lit(4294967296).cast("bigint")))
    return F.when(folded >= 2147483648, folded - 4294967296).otherwise(folded).cast("bigint")
