"""Removes passages that already stand in an earlier document.

Repeated windows are found level by level. The first level looks at short word sequences; only
where these repeat, windows of twice the length are looked at, and so on up to the length asked
for, or until none is left. Below the last level, one sequence stands for all around it: of each
window of the next length, the one with the smallest hash, which is the same in every copy of
that window.

A task first compares the documents it reads with each other. Of the documents that share a
sequence, it sends only the first to the shuffle, so a passage in a third of all documents arrives
as one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.texts import map_rows, word_grams, word_hashes
from cinerank.session import materialize, temporary_tables

# Sequences at the first level have at least this many words; shorter ones repeat everywhere.
FIRST_WORDS = 6
# Sequences that a task compares with each other before it sends them on.
BLOCK = 2_000_000
# Documents without an id count as one, after all others.
NO_ID = 2**63 - 1


def level_lengths(window: int) -> list[int]:
    """Window lengths from short to long; each is at most twice the one before."""
    lengths = [window]
    while lengths[0] >= 2 * FIRST_WORDS:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def stand_ins(words: np.ndarray, length: int, window: int) -> np.ndarray:
    """For each window of ``window`` words the smallest hash of its sequences of ``length`` words."""
    least, width, step = word_grams(words, length), window - length + 1, 1
    if len(least) < width:
        return least[:0]
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    rest = width - step
    return np.minimum(least[:len(least) - rest], least[rest:])


def _sequences(words: np.ndarray, lengths: list[int], level: int, repeated: np.ndarray | None) -> np.ndarray:
    """Distinct sequences of a document to look at on a level, given the repeated ones of the level before."""
    length = lengths[level]
    whole = None
    if repeated is not None:
        whole = word_grams(words, length)[np.isin(stand_ins(words, lengths[level - 1], length), repeated)]
        if level + 1 == len(lengths) or not len(whole):
            return np.unique(whole)
    asked = np.unique(stand_ins(words, length, lengths[min(level + 1, len(lengths) - 1)]))
    return asked if whole is None else asked[np.isin(asked, whole)]


def _compare_block(ids: list[int], found: list[np.ndarray], last: bool) -> Iterator[tuple[pa.Array, ...]]:
    """Rows for the shuffle (id, sequence, null) and rows of sequences already known to repeat
    (id, null, sequences). On the last level a document's own are those an earlier one has."""
    order = sorted(range(len(ids)), key=ids.__getitem__)
    sequence = np.concatenate([found[i] for i in order])
    owner = np.repeat(np.array([ids[i] for i in order], dtype=np.int64), [len(found[i]) for i in order])
    by_sequence = np.argsort(sequence, kind="stable")
    sequence, owner = sequence[by_sequence], owner[by_sequence]
    first = np.flatnonzero(np.diff(sequence, prepend=~sequence[:1]) != 0)
    yield pa.array(owner[first]), pa.array(sequence[first].view(np.int64)), pa.nulls(len(first), pa.list_(pa.int64()))

    sizes = np.diff(np.append(first, len(sequence)))
    later = owner != np.repeat(owner[first], sizes)
    known = later if last else np.repeat(np.logical_or.reduceat(later, first), sizes)
    sequence, owner = sequence[known], owner[known]
    by_owner = np.argsort(owner, kind="stable")
    sequence, owner = sequence[by_owner], owner[by_owner]
    first = np.flatnonzero(np.diff(owner, prepend=-1) != 0) if len(owner) else np.empty(0, dtype=np.int64)
    lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(owner)), pa.int32()), pa.array(sequence.view(np.int64)))
    yield pa.array(owner[first]), pa.nulls(len(first), pa.int64()), lists


def _look_up(docs: DataFrame, lengths: list[int], level: int) -> DataFrame:
    """One row per document with repeated sequences on a level: id, repeated.

    ``docs`` has id, text and, after the first level, the repeated sequences of the level before.
    """
    last = level + 1 == len(lengths)

    def compare(batches):
        names = ["id", "sequence", "known"]
        ids, found, size = [], [], 0
        for batch in batches:
            lists = batch.column(2) if level else None
            for i, (key, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1), strict=True)):
                words = word_hashes((text.as_py() or "").encode().split())
                repeated = lists[i].values.to_numpy().view(np.uint64) if level else None
                sequences = _sequences(words, lengths, level, repeated)
                if len(sequences):
                    ids.append(key)
                    found.append(sequences)
                    size += len(sequences)
                if size >= BLOCK:
                    yield from (pa.RecordBatch.from_arrays(list(rows), names) for rows in _compare_block(ids, found, last))
                    ids, found, size = [], [], 0
        if size:
            yield from (pa.RecordBatch.from_arrays(list(rows), names) for rows in _compare_block(ids, found, last))

    with temporary_tables(docs.sparkSession):
        compared = materialize(docs.mapInArrow(compare, "id long, sequence long, known array<long>"), "passage_sequences")
        same = Window.partitionBy("sequence")
        other = F.min("id").over(same) < (F.col("id") if last else F.max("id").over(same))
        answered = (compared.where("sequence is not null").select("id", "sequence", other.alias("other")).where("other")
                    .groupBy("id").agg(F.collect_list("sequence").alias("known")))
        return materialize(compared.where("known is not null").select("id", "known").unionByName(answered)
                           .groupBy("id").agg(F.flatten(F.collect_list("known")).alias("repeated")),
                           "repeated_sequences", outlive=True)


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, n_words, n_removed, kept.

    Words are separated by ASCII white space. Every word is removed that lies in a window of ``window``
    words which also stands in a document with a smaller id; all windows are judged on the
    texts as given. ``kept`` holds the other words, joined by single spaces.

    Ids are whole numbers. Rows that repeat an id are one document, and rows without an id are
    one that follows all others. A null or blank text has no words. Texts are read whole. An empty
    table gives an empty result; other columns are ignored.
    """
    lengths = level_lengths(window)
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    repeated = _look_up(texts, lengths, 0)
    for level in range(1, len(lengths)):
        if repeated.isEmpty():
            break
        repeated = _look_up(texts.join(repeated, "id"), lengths, level)

    def strip(rows):
        for key, text, sequences in rows:
            words = (text or "").encode().split()
            total = len(words)
            if sequences:
                inside = np.isin(word_grams(word_hashes(words), window), np.array(sequences, dtype=np.int64).view(np.uint64))
                steps = np.zeros(total + 1, dtype=np.int64)
                at = np.flatnonzero(inside)
                steps[at] += 1
                steps[at + window] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
            yield None if key == NO_ID else key, total, total - len(words), b" ".join(words).decode()

    kept = map_rows(texts.join(repeated, "id", "left"), strip, "id long, n_words long, n_removed long, kept string",
                    chunk=256)
    return kept.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_words", "n_removed", "kept")


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier one has."""
    kept = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
