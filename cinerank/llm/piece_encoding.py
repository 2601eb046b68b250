"""Encodes texts into vocabulary pieces by a unigram model, and decodes them.

Of all ways to cut a text into pieces the one with the highest sum of log scores is taken
(Viterbi). Pieces are looked up in a double-array trie over UTF-8 bytes. White space is
marked in the text, so decoding restores it; characters that no piece covers become byte
pieces.
"""

from __future__ import annotations

import math
import os
from array import array

import numpy as np
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from cinerank.llm.texts import map_rows, worker_memory

SPACE = "▁"
# Penalty of an uncovered character below the lowest score of any piece.
UNKNOWN_PENALTY = 10.0
# Stretches of text that can be cut into pieces on their own, if each piece of a vocabulary
# is such a stretch itself. The finest of these that fits the vocabulary is used.
CHUNKS = [regex.compile(pattern.replace("_", SPACE), regex.DOTALL)
          for pattern in (r"_*\p{L}+|_*[^\p{L}_]+|_+", r"_*[^_]+|_+", r".+")]
CACHE_CHUNKS = 1_500_000


class DoubleArrayTrie:
    """Byte trie in two arrays: the child of node n for byte b is at base[n] + b, if
    check there names n. ``piece`` holds the id of the piece that ends at a node, or -1."""

    def __init__(self, pieces: dict[bytes, int]):
        tree: dict = {}
        for text, number in pieces.items():
            node = tree
            for byte in text:
                node = node.setdefault(byte, {})
            node[-1] = number
        size = 1024
        self.base, self.check, self.piece = [0] * size, [-1] * size, [-1] * size
        taken, first_free = bytearray(size), 257  # so that a base is never negative
        waiting = [(0, tree)]
        while waiting:
            place, node = waiting.pop()
            self.piece[place] = node.pop(-1, -1)
            if not node:
                continue
            wanted = sorted(node)
            while taken[first_free]:
                first_free += 1
            base = first_free - wanted[0]
            while any(taken[base + byte] for byte in wanted):
                base += 1
                if base + 512 > len(taken):  # room for every byte of this and the next node
                    grow = len(taken)
                    taken.extend(bytes(grow))
                    for numbers, empty in ((self.base, 0), (self.check, -1), (self.piece, -1)):
                        numbers.extend([empty] * grow)
            self.base[place] = base
            for byte in wanted:
                taken[base + byte] = 1
                self.check[base + byte] = place
                waiting.append((base + byte, node[byte]))


class PieceModel:
    """Pieces, scores and trie of a vocabulary file, with encoding and decoding of texts."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, "rb") as file:
            source = sentencepiece.SentencePieceProcessor(model_proto=file.read())
        count = source.get_piece_size()
        ordinary = [i for i in range(count)
                    if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))]
        names = [source.id_to_piece(i) for i in range(count)]
        self.scores = [source.get_score(i) for i in range(count)]
        self.unknown = min(self.scores[i] for i in ordinary) - UNKNOWN_PENALTY
        self.trie = DoubleArrayTrie({names[i].encode(): i for i in ordinary})
        self.byte_ids = [source.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.bytes = [names[i].replace(SPACE, " ").encode() for i in range(count)]
        for byte, number in enumerate(self.byte_ids):
            self.bytes[number] = bytes([byte])
        self.chunks = next(chunks for chunks in CHUNKS if all(chunks.fullmatch(names[i]) for i in ordinary))
        self.known: dict[str, bytes] = {}

    def cut(self, chunk: bytes) -> list[int]:
        """Ids of the best pieces of a stretch of text, by Viterbi from left to right."""
        base, check, piece, scores = self.trie.base, self.trie.check, self.trie.piece, self.scores
        size = len(chunk)
        best = [-math.inf] * (size + 1)
        start_of, piece_of = [0] * (size + 1), [-1] * (size + 1)
        best[0] = 0.0
        for start, lead in enumerate(chunk):
            so_far = best[start]
            if so_far == -math.inf:
                continue
            character = start + (1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4)
            node, end, covered = 0, start, False
            while end < size:
                below = base[node] + chunk[end]
                if check[below] != node:
                    break
                node = below
                end += 1
                number = piece[node]
                if number >= 0:
                    covered = covered or end == character
                    score = so_far + scores[number]
                    if score > best[end]:
                        best[end], start_of[end], piece_of[end] = score, start, number
            if not covered and so_far + self.unknown > best[character]:
                best[character], start_of[character], piece_of[character] = so_far + self.unknown, start, -1
        ids, end = [], size
        while end:
            start = start_of[end]
            ids += [piece_of[end]] if piece_of[end] >= 0 else [self.byte_ids[b] for b in reversed(chunk[start:end])]
            end = start
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text, which is read as if a space stood before it."""
        if not text:
            return np.empty(0, dtype=np.int32)
        known = self.known
        if len(known) > CACHE_CHUNKS:
            known.clear()
        chunks = self.chunks.findall(SPACE + text.replace(" ", SPACE))
        for chunk in chunks:
            if chunk not in known:
                known[chunk] = array("i", self.cut(chunk.encode())).tobytes()
        return np.frombuffer(b"".join(map(known.__getitem__, chunks)), dtype=np.int32)

    def decode(self, ids: list[int]) -> str:
        """Text of piece ids; bytes that form no character become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode(errors="replace")[1:]


def encode_pieces(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, n_pieces, pieces (ids), restored.

    ``restored`` tells whether decoding gives the text back, which holds for every text
    without the white-space mark U+2581 itself. A null text counts as empty and has no
    pieces. Null ids and repeated rows are passed through; other columns are ignored.
    """
    model = PieceModel(vocabulary)

    def convert(rows):
        model.known = worker_memory(vocabulary)
        for key, text in rows:
            ids = model.encode(text or "")
            yield key, len(ids), ids, model.decode(ids.tolist()) == (text or "")

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(id_col, text_col), convert,
                    f"`{id_col}` {kind}, n_pieces long, pieces array<int>, restored boolean", chunk=512)


def decode_pieces(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id") -> DataFrame:
    """Texts of the ``pieces`` of each row: ``id_col``, text. Null pieces give an empty text."""
    model = PieceModel(vocabulary)
    kind = encoded.schema[id_col].dataType.simpleString()
    return map_rows(encoded.select(id_col, "pieces"), lambda rows: ((key, model.decode(ids or [])) for key, ids in rows),
                    f"`{id_col}` {kind}, text string", chunk=512)


def document_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Vocabulary pieces of every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return encode_pieces(spark.read.parquet(f"{root}/documents.parquet"), f"{folder}/piece_bpe_32k.model")
