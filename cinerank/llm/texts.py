"""Helpers shared by the text operators: slicing long texts and mapping Arrow batches."""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Longest stretch of text that a Python helper handles at once.
SLICE_CHARS = 1_000_000
# A place between a character that is not white space and a space before a letter: no
# tokenizer used here joins text across it.
_SAFE_CUT = re.compile(r"(?<=\S)(?= [^\W\d_])")


def text_slices(text: str, size: int = SLICE_CHARS) -> Iterator[str]:
    """Cuts a very long text where no pre-token spans the cut, so memory stays bounded."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def word_grams(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all sequences of ``size`` neighbouring words, given by their hashes."""
    count = max(0, len(words) - size + 1)
    grams = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        grams = (grams ^ words[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    return grams


@lru_cache(maxsize=4)
def worker_memory(name: str) -> dict:
    """A dictionary that lives as long as the Python process, so that tasks which follow each
    other on a worker share what they have computed. Callers bound its size."""
    return {}


def map_rows(df: DataFrame, convert: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str,
             chunk: int = 1024) -> DataFrame:
    """Runs ``convert`` once per partition, from an iterator of its rows to output rows.

    Rows arrive as plain tuples in Arrow batches and leave in batches of ``chunk`` rows, so
    a partition is never held as a whole.
    """
    struct = StructType.fromDDL(schema)

    def run(batches):
        arrow = to_arrow_schema(struct)
        rows = (row for batch in batches
                for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for part in itertools.batched(convert(rows), chunk):
            columns = zip(*part, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, type=field.type) for values, field in zip(columns, arrow, strict=True)],
                schema=arrow)

    return df.mapInArrow(run, struct)
