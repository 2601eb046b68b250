"""Packs documents into as few fixed-length token sequences as possible.

Documents are tokenized and closed by a separator; only those longer than a sequence are
cut. Pieces are dealt at random into groups of bounded size that are packed independently:
best fit, longest first, then a local search that moves or exchanges pieces between
underfull bins. Each step raises the sum of squared fills, so the emptiest bins drain
until they vanish. A group can waste less than one sequence per few thousand.
"""

from __future__ import annotations

import base64
import itertools
import os
import zlib

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.texts import map_rows, text_slices
from cinerank.session import materialize

# Split pattern of the byte-level vocabulary.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEPARATOR = 0
GROUP_PIECES = 8192


class Encoder:
    """Byte-level tokenizer read from a rank file; special strings keep their own ids."""

    def __init__(self, ranks_file: str, special: dict[str, int]):
        with open(ranks_file, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.parts = {"name": "pack", "pat_str": PRE_TOKENS, "mergeable_ranks": ranks, "special_tokens": special}

    def start(self):
        coder, special = tiktoken.Encoding(**self.parts), list(self.parts["special_tokens"])

        def encode(text: str) -> np.ndarray:
            found = any(token in text for token in special)
            read = (lambda x: coder.encode(x, allowed_special="all")) if found else coder.encode_ordinary
            parts = [np.array(read(piece), dtype="<u4") for piece in text_slices(text)]
            return np.concatenate([*parts, np.array([SEPARATOR], dtype="<u4")])

        return encode


def cut_documents(docs: DataFrame, encoder: Encoder, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """Pieces of all documents: id, piece, start, length, ids_crc32.

    A document longer than ``capacity`` is cut so that all pieces but the first are full.
    """
    def convert(rows):
        encode = encoder.start()
        for key, text in rows:
            ids = encode(text or "")
            first = (len(ids) - 1) % capacity + 1
            edges = [0, *range(first, len(ids) + 1, capacity)]
            for piece, (start, end) in enumerate(itertools.pairwise(edges)):
                yield key, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(id_col, text_col), convert,
                    f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item indexes: longest first, each into the fullest bin that still holds it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        size = lengths[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            home = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[home].append(item)
        else:
            room, home = capacity, len(bins)
            bins.append([item])
        by_room[room - size].append(home)
        rooms |= 1 << (room - size)
    return bins


def choices(members: list[int], lengths: list[int]) -> list[tuple[int, ...]]:
    """One or two pieces of a bin, once for each combination of lengths."""
    by_length: dict[int, list[int]] = {}
    for item in members:
        by_length.setdefault(lengths[item], []).append(item)
    singles = [(items[0],) for items in by_length.values()]
    twins = [(items[0], items[1]) for items in by_length.values() if len(items) > 1]
    return singles + twins + [(a, b) for (a,), (b,) in itertools.combinations(singles, 2)]


def drain_bins(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Moves and exchanges pieces between underfull bins while the sum of squared fills grows.

    One or two pieces of an emptier bin go to a fuller one, for none, one or two shorter ones.
    Every underfull bin takes part. The search ends when no such exchange is left, or when
    fewer bins are impossible.
    """
    fill = [sum(lengths[i] for i in members) for members in bins]
    home = {item: b for b, members in enumerate(bins) for item in members}
    fewest = max(-(-sum(fill) // capacity), sum(length > capacity // 2 for length in lengths))
    left, moved = len(bins), True
    while moved and left > fewest:
        moved = False
        order = sorted((b for b in range(len(bins)) if 0 < fill[b] < capacity), key=lambda b: (-fill[b], b))
        waiting = set(order)
        offers: list[list[tuple[int, ...]]] = [[] for _ in range(capacity + 1)]
        for b in order:
            for items in choices(bins[b], lengths):
                offers[sum(lengths[i] for i in items)].append(items)
        sizes = sum(1 << size for size, offered in enumerate(offers) if offered)  # bit s: some offer has size s
        for target in order:
            # From here on the bin only receives, so all offers left are of emptier bins.
            waiting.discard(target)
            while 0 < fill[target] < capacity and left > fewest:
                best = (0, 0, ())
                for taken in [(), *choices(bins[target], lengths)]:
                    back = sum(lengths[i] for i in taken)
                    size = (sizes & ((1 << min(capacity, back + capacity - fill[target]) + 1) - 1)).bit_length() - 1
                    best = max(best, (size - back, size, taken))
                gain, size, taken = best
                if not gain:
                    break
                given = offers[size].pop()
                if not offers[size]:
                    sizes ^= 1 << size
                source = home[given[0]]
                # Offers outdated by an earlier exchange of this pass are made anew in the next.
                if source not in waiting or home[given[-1]] != source or fill[target] + gain <= fill[source]:
                    continue
                bins[source] = [i for i in bins[source] if i not in given] + list(taken)
                bins[target] = [i for i in bins[target] if i not in taken] + list(given)
                home.update(dict.fromkeys(given, target) | dict.fromkeys(taken, source))
                fill[source] -= gain
                fill[target] += gain
                left -= not bins[source]
                moved = True
    return [members for members in bins if members]


def pack_group(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Adds a bin number within the group and the place in it to each piece."""
    pieces = pieces.sort_values([pieces.columns[0], "piece", "start"], kind="stable").reset_index(drop=True)
    lengths = pieces["length"].tolist()
    numbers, offsets = [0] * len(lengths), [0] * len(lengths)
    for number, members in enumerate(drain_bins(best_fit(lengths, capacity), lengths, capacity)):
        place = 0
        for item in members:
            numbers[item], offsets[item] = number, place
            place += lengths[item]
    return pieces.assign(sequence_id=numbers, offset=offsets)


def pack_documents(docs: DataFrame, encoder: Encoder, capacity: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per piece: ``id_col``, piece, start, length, ids_crc32, sequence_id, offset.

    A null or empty text is a document of the separator alone. Repeated rows are packed as
    often as they occur; null ids are packed like others; other columns are ignored. An
    empty table gives an empty result. Offsets of a sequence leave no gap from 0 on.
    """
    pieces = materialize(cut_documents(docs, encoder, capacity, id_col, text_col), "token_pieces")
    groups = -(-pieces.where(F.col("length") < capacity).count() // GROUP_PIECES) or 1
    full = pieces.where(F.col("length") == capacity).withColumns({
        # Negative numbers, apart from those of the packed groups.
        "sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        packed = pack_group(group.drop(columns="_group"), capacity)
        packed["sequence_id"] += key[0] << 32
        return packed

    # Dealt by place in the stored table, so that repeated rows do not all meet in one group.
    part = pieces.where(F.col("length") < capacity).withColumn(
        "_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return part.groupBy("_group").applyInPandas(pack, full.schema).unionByName(full)


def byte_encoder(folder: str) -> Encoder:
    """Encoder of the byte-level vocabulary in a folder of tokenizer files."""
    return Encoder(f"{folder}/byte_bpe_50k.tiktoken", {"<|endoftext|>": 50256})


def document_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 byte-level tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"),
                          byte_encoder(tokenizers or os.environ["TOKENIZER_DIR"]))
