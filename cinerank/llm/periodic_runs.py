"""Stretches of a text that repeat the same words over and over.

Words become numbers, and a text is compressed by recursive pairing (Re-Pair): in each round the
most frequent pairs of neighbours become new symbols, until no pair occurs twice. A run that
lies across the joint of a symbol's two halves is sought once for that symbol, however often
the symbol occurs, and is then carried to all its places. Pieces of one run that several symbols
found are merged.

Every few words of a run occur again within the run. Only stretches for which this holds are
compressed, so an ordinary text costs no more than one look at its word sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.texts import map_rows, word_grams, word_hashes

_ODD = np.uint64(0x9E3779B97F4A7C15)


def recurring_stretches(words: np.ndarray, size: int, shortest: int) -> list[tuple[int, int]]:
    """Stretches of at least ``shortest`` words that are covered by sequences of ``size`` words
    which occur more than once."""
    grams = word_grams(words, size)
    ordered = np.sort(grams)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return []
    steps = np.zeros(len(words) + 1, dtype=np.int32)
    at = np.flatnonzero(np.isin(grams, twice))
    steps[at] += 1
    steps[at + size] -= 1
    edges = np.flatnonzero(np.diff(np.cumsum(steps) > 0, prepend=False))
    return [(int(start), int(end)) for start, end in zip(edges[::2], edges[1::2], strict=True) if end - start >= shortest]


class PairGrammar:
    """Symbols that derive a sequence of numbers; ``halves`` is None for a number itself.

    ``first`` and ``length`` give a place where the symbol's numbers stand in the sequence.
    The symbol ``root`` derives the whole sequence.
    """

    def __init__(self, numbers: np.ndarray):
        _, first, sequence = np.unique(numbers, return_index=True, return_inverse=True)
        self.first, self.length, self.halves = first.tolist(), [1] * len(first), [None] * len(first)
        self._known = {}
        places = np.arange(len(numbers))
        while len(sequence) > 1:
            pairs = sequence[:-1].astype(np.int64) * len(self.first) + sequence[1:]
            _, which, counts = np.unique(pairs, return_inverse=True, return_counts=True)
            if counts.max() > 1:
                # The pairs that beat both neighbours; the order of pairs settles ties in number.
                rank = np.empty(len(counts), dtype=np.int64)
                rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
                rank[counts == 1] = -1
                chosen = self._peaks(rank[which])
            else:
                chosen = np.arange(0, len(sequence) - 1, 2)
            sequence, places = self._replace(sequence, places, chosen)
        self.root = int(sequence[0])

    @staticmethod
    def _peaks(rank: np.ndarray) -> np.ndarray:
        """Places whose rank is above that of both neighbours. Equal neighbours are overlapping
        pairs of one number; every other of them is taken."""
        starts = np.flatnonzero(np.diff(rank, prepend=-2))
        value = rank[starts]
        around = np.concatenate([[-1], value, [-1]])
        high = (value > around[:-2]) & (value > around[2:])
        ends = np.append(starts[1:], len(rank))
        offset = np.arange(len(rank)) - np.repeat(starts, ends - starts)
        return np.flatnonzero(np.repeat(high, ends - starts) & (offset % 2 == 0))

    def _replace(self, sequence: np.ndarray, places: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        symbols = []
        for left, right, place in zip(sequence[chosen].tolist(), sequence[chosen + 1].tolist(), places[chosen].tolist(),
                                      strict=True):
            symbol = self._known.get((left, right))
            if symbol is None:
                symbol = self._known[left, right] = len(self.first)
                self.first.append(place)
                self.length.append(self.length[left] + self.length[right])
                self.halves.append((left, right))
            symbols.append(symbol)
        sequence = sequence.copy()
        sequence[chosen] = symbols
        keep = np.ones(len(sequence), dtype=bool)
        keep[chosen + 1] = False
        return sequence[keep], places[keep]


class JointRuns:
    """Finds the runs across a place of a sequence of 64-bit word hashes."""

    def __init__(self, words: np.ndarray, shortest: int, repeats: int):
        self.words, self.shortest, self.repeats = words, shortest, repeats
        # The longer part of a run beside a joint holds this many words of the next period.
        self.size = max(1, shortest * (repeats - 2) // (2 * repeats))
        self.grams = word_grams(words, self.size)
        self.power = np.cumprod(np.full(len(words) + 1, _ODD)) * np.uint64(0x50B3_4A2D_91E7_C6F5)
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(words * self.power[:-1])])

    def _same(self, start: np.ndarray, length: np.ndarray, shift: np.ndarray) -> np.ndarray:
        """Whether, but for chance, ``length`` words from ``start`` stand again ``shift`` words later."""
        here = self.sums[start + length] - self.sums[start]
        later = self.sums[start + shift + length] - self.sums[start + shift]
        return here * self.power[shift] == later * self.power[0]

    def _after(self, joint: int, high: int, longest: int) -> np.ndarray:
        """Periods of runs with their longer part after ``joint``."""
        if joint + self.size > high:
            return np.empty(0, dtype=np.int64)
        periods = 1 + np.flatnonzero(self.grams[joint + 1:min(joint + longest, high - self.size) + 1] == self.grams[joint])
        half = (periods + 1) // 2
        inside = joint + periods + half <= high
        periods, half = periods[inside], half[inside]
        return periods[self._same(np.full(len(periods), joint), half, periods)]

    def _before(self, joint: int, low: int, longest: int) -> np.ndarray:
        """Periods of runs with their longer part before ``joint``."""
        start = joint - self.size
        if start < low:
            return np.empty(0, dtype=np.int64)
        earlier = self.grams[max(low, start - longest):start]
        periods = (len(earlier) - np.flatnonzero(earlier == self.grams[start]))[::-1]
        half = (periods + 1) // 2
        inside = joint - periods - half >= low
        periods, half = periods[inside], half[inside]
        return periods[self._same(joint - periods - half, half, periods)]

    def across(self, low: int, joint: int, high: int) -> list[tuple[int, int, int]]:
        """Runs within ``low`` to ``high`` that touch ``joint``: start, end, smallest period."""
        longest = (high - low) // self.repeats
        runs = {}
        for after, periods in ((True, self._after(joint, high, longest)), (False, self._before(joint, low, longest))):
            while len(periods):
                period = int(periods[0])
                periods = periods[1:]
                inner = joint if after else joint - period - 1
                differs = np.flatnonzero(self.words[low:high - period] != self.words[low + period:high]) + low
                place = int(np.searchsorted(differs, inner))
                start = int(differs[place - 1]) + 1 if place else low
                end = (int(differs[place]) if place < len(differs) else high - period) + period
                if end - start >= max(self.shortest, self.repeats * period):
                    runs[start, end] = min(period, runs.get((start, end), period))
                    # Multiples of the period give the same stretch again.
                    reach = end - joint if after else joint - start
                    periods = periods[(periods % period != 0) | (periods > reach)]
        return [(start, end, period) for (start, end), period in runs.items()]


def _stretch_runs(words: np.ndarray, shortest: int, repeats: int) -> Iterator[tuple[int, int, int]]:
    """Runs of one stretch as start, end, period; some are parts of others."""
    grammar, joints = PairGrammar(words), JointRuns(words, shortest, repeats)
    runs, holds = {}, set()
    for symbol, halves in enumerate(grammar.halves):
        if halves and grammar.length[symbol] >= shortest:
            low = grammar.first[symbol]
            found = joints.across(low, low + grammar.length[halves[0]], low + grammar.length[symbol])
            if found:
                runs[symbol] = [(start - low, end - low, period) for start, end, period in found]
            if found or halves[0] in holds or halves[1] in holds:
                holds.add(symbol)
    places = [(grammar.root, 0)]
    while places:
        symbol, at = places.pop()
        if symbol in holds:
            for start, end, period in runs.get(symbol, ()):
                yield at + start, at + end, period
            left, right = grammar.halves[symbol]
            places += [(left, at), (right, at + grammar.length[left])]


def find_runs(words: np.ndarray, shortest: int = 24, repeats: int = 3) -> list[tuple[int, int, int]]:
    """All runs of a sequence of 64-bit word hashes, as start, length, period, in order.

    A run has at least ``shortest`` words and ``repeats`` periods (three or more), its period is
    the smallest it has, and no neighbouring word continues it.
    """
    if repeats < 3:
        raise ValueError("repeats must be at least 3")
    found = set()
    for low, high in recurring_stretches(words, max(1, shortest // repeats), shortest):
        found.update((period, low + start, -(low + end)) for start, end, period in _stretch_runs(
            words[low:high], shortest, repeats))
    runs, last, reach = [], None, 0
    for period, start, end in sorted(found):
        # Of the pieces of one run the longest comes first.
        if period != last or -end > reach:
            runs.append((start, -end - start, period))
            last, reach = period, -end
    return sorted(runs)


def periodic_runs(docs: DataFrame, shortest: int = 24, repeats: int = 3, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, n_words, runs, collapsed.

    Words are separated by ASCII white space. ``runs`` lists start (word number from 0), length and
    period, in words, of every stretch that :func:`find_runs` finds. ``collapsed`` is the text
    with only the first period of each run, its words joined by single spaces. A null or blank text
    has no words and no runs. Texts of any length are read whole, and rows that repeat an id each
    have a row. An empty table gives an empty result; other columns are ignored.
    """
    def convert(rows):
        for key, text in rows:
            words = (text or "").encode().split()
            hashes = word_hashes(words)
            runs = find_runs(hashes, shortest, repeats) if len(words) >= shortest else []
            if runs:
                keep = np.ones(len(words), dtype=bool)
                for start, length, period in runs:
                    keep[start + period:start + length] = False
                words = [words[i] for i in np.flatnonzero(keep)]
            yield (key, len(hashes), [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs],
                   b" ".join(words).decode())

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(F.col(id_col), F.col(text_col)), convert,
                    f"`{id_col}` {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, "
                    "collapsed string", chunk=256)


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The output of :func:`periodic_runs` in figures: n_runs; start, length, period and
    exponent_milli of the run with the most repetitions (the first of equals); digests of all
    runs and of the collapsed text."""
    # Exact comparison of length / period, then start, then period.
    most = F.expr("array_sort(runs, (a, b) -> CASE "
                  "WHEN a.length * b.period <> b.length * a.period THEN if(a.length * b.period > b.length * a.period, -1, 1) "
                  "WHEN a.start <> b.start THEN if(a.start < b.start, -1, 1) "
                  "WHEN a.period <> b.period THEN if(a.period < b.period, -1, 1) ELSE 0 END)[0]")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.withColumn("_most", F.when(F.size("runs") > 0, most)).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "_most.start", "_most.length", "_most.period",
        F.expr("1000 * _most.length div _most.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
