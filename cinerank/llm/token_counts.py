"""Token counts of whole texts under a byte-pair vocabulary with word ends.

Counting needs no token ids per text, only how many symbols each distinct pre-token
leaves. New pre-tokens of a batch are held together as one ragged NumPy array. Each round
applies, in all of them at once, the pair of lowest rank of every pre-token, until no
known pair is left; what survives is the count.
"""

from __future__ import annotations

import itertools
import json
import os
import unicodedata

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from cinerank.llm.texts import map_rows, text_slices, worker_memory

NO_RANK = np.iinfo(np.int32).max
# Pre-tokens remembered per worker before the memory starts anew.
CACHE_WORDS = 1_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the rest follow from U+0100 in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class RankMerger:
    """Merge table of a byte-pair vocabulary and the batched merge over it."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], dtype=np.int64)
        self.final = np.array([vocab[s + suffix] for s in symbols], dtype=np.int64)
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.ranks = order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.special = [token["content"] for token in spec["added_tokens"]]

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_RANK)

    def counts(self, words: list[str]) -> np.ndarray:
        """Symbols left of each non-empty pre-token after all merges."""
        encoded = [word.encode() for word in words]
        lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        raw = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        ids = self.inner[raw]
        ends = np.cumsum(lengths)
        ids[ends - 1] = self.final[raw[ends - 1]]
        result = np.zeros(len(words), dtype=np.int64)
        alive = np.arange(len(words))
        ranks = np.full(len(ids), NO_RANK, dtype=np.int32)
        ranks[:-1] = self.pair_ranks(ids[:-1], ids[1:])
        ranks[ends - 1] = NO_RANK
        while len(alive):
            starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == NO_RANK
            if done.any():
                result[alive[done]] = lengths[done]
                keep = ~np.repeat(done, lengths)
                ids, ranks = ids[keep], ranks[keep]
                alive, lengths, lowest = alive[~done], lengths[~done], lowest[~done]
                if not len(alive):
                    break
            hit = ranks == np.repeat(lowest, lengths)
            # In a run of equal symbols (aaa) every second hit overlaps the one before it.
            place = np.arange(len(hit))
            run_start = np.maximum.accumulate(np.where(hit, -1, place))
            at = np.flatnonzero(hit & ((place - run_start) % 2 == 1))
            ids[at] = self.merged[lowest[np.searchsorted(np.cumsum(lengths), at, side="right")]]
            last = ranks[at + 1]
            keep = np.ones(len(ids), dtype=bool)
            keep[at + 1] = False
            owner = np.repeat(np.arange(len(lengths)), lengths)
            lengths = lengths - np.bincount(owner[at], minlength=len(lengths))
            ranks[at] = last
            ids, ranks = ids[keep], ranks[keep]
            at = at - np.arange(len(at))
            closing = np.zeros(len(ids), dtype=bool)
            closing[np.cumsum(lengths) - 1] = True
            touched = np.zeros(len(ids), dtype=bool)
            touched[at] = touched[at[at > 0] - 1] = True
            ranks[touched & closing] = NO_RANK
            changed = np.flatnonzero(touched & ~closing)
            ranks[changed] = self.pair_ranks(ids[changed], ids[changed + 1])
        return result


class TokenCounter:
    """Counts tokens of whole texts; remembers the counts of pre-tokens it has seen."""

    WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, merger: RankMerger):
        self.merger = merger
        self.known: dict[str, int] = {}
        self.special = regex.compile("|".join(map(regex.escape, merger.special)))

    def _words(self, text: str) -> list[str]:
        # Lower-casing is by character, so a capital sigma never becomes a final one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.WORDS.findall(text)

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; special strings inside a text count as one token each."""
        totals = [0] * len(texts)
        pending: list[tuple[int, list[str]]] = []
        held = 0
        for i, text in enumerate(texts):
            for piece in text_slices(text):
                parts = self.special.split(piece)
                totals[i] += len(parts) - 1
                for part in parts:
                    pending.append((i, self._words(part)))
                held += len(piece)
                if held > 4_000_000:
                    self._settle(pending, totals)
                    pending, held = [], 0
        self._settle(pending, totals)
        return totals

    def _settle(self, pending: list[tuple[int, list[str]]], totals: list[int]) -> None:
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        new = list({word for _, words in pending for word in words if word not in self.known})
        if new:
            self.known.update(zip(new, self.merger.counts(new).tolist(), strict=True))
        lookup = self.known.__getitem__
        for i, words in pending:
            totals[i] += sum(map(lookup, words))


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 2048) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, n_bytes, n_tokens, over_limit.

    ``vocabulary`` is the path of a tokenizer definition (JSON) that every text is counted
    by, whole and without added begin or end tokens. A null text counts as empty: no bytes
    and no tokens. Null ids and repeated rows are passed through row by row; other columns
    are ignored.
    """
    with open(vocabulary, encoding="utf-8") as file:
        merger = RankMerger(file.read())

    def convert(rows):
        counter = TokenCounter(merger)
        counter.known = worker_memory(vocabulary)
        for part in itertools.batched(rows, 1024):
            texts = [text or "" for _, text in part]
            for (key, _), text, tokens in zip(part, texts, counter.count(texts), strict=True):
                yield key, len(text.encode()), tokens, tokens > limit

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(id_col, text_col), convert,
                    f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document under the lower-casing word vocabulary."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), f"{folder}/word_bpe_49k.json")
