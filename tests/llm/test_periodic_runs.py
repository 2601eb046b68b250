"""Repeating stretches of words against a search by brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from cinerank.llm.periodic_runs import PairGrammar, find_runs, periodic_runs, run_digests
from tests.llm.helpers import ODD_TEXTS, table


def all_runs(words: list, shortest: int, repeats: int) -> list[tuple]:
    """Tries every period at every place."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(shortest, repeats * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def hashes(words: list) -> np.ndarray:
    return np.array(words, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03) + np.uint64(77)


@pytest.mark.parametrize(("shortest", "repeats"), [(24, 3), (3, 3), (10, 4)])
def test_runs_equal_brute_force(shortest, repeats):
    chance = random.Random(shortest)
    for _ in range(400):
        letters, words = chance.choice([1, 2, 3, 20]), []
        while len(words) < chance.randrange(150):
            unit = [chance.randrange(letters) for _ in range(chance.randrange(1, 20))]
            words += (unit * chance.randrange(1, 9))[:chance.randrange(1, 90)]
        assert find_runs(hashes(words), shortest, repeats) == all_runs(words, shortest, repeats)


def test_grammar_derives_its_sequence_and_repeats_no_pair():
    chance = random.Random(3)
    numbers = [chance.randrange(4) for _ in range(60)] * 5
    grammar = PairGrammar(np.array(numbers))

    def derive(symbol):
        halves = grammar.halves[symbol]
        return derive(halves[0]) + derive(halves[1]) if halves else [numbers[grammar.first[symbol]]]

    assert derive(grammar.root) == numbers
    pairs = [halves for halves in grammar.halves if halves]
    assert len(pairs) == len(set(pairs))


def test_a_word_repeated_a_million_times_is_one_run():
    assert find_runs(hashes([5] * 1_000_000)) == [(0, 1_000_000, 1)]


def test_two_repeats_are_refused():
    with pytest.raises(ValueError, match="repeats"):
        find_runs(hashes([1, 2]), 2, 2)


def test_collapsed_texts_and_digests(spark):
    unit = "a passage of eight words that comes back"
    texts = [*ODD_TEXTS, f"intro {' '.join([unit] * 4)} a passage end"]
    found = periodic_runs(table(spark, texts))
    rows = {row.doc_id: row for row in found.collect()}
    assert [tuple(run) for run in rows[len(texts) - 1].runs] == [(1, 34, 8)]
    assert rows[len(texts) - 1].collapsed == f"intro {unit} end"
    assert rows[7].collapsed == "a b c"
    assert rows[None].collapsed == "one"
    assert all(rows[i].collapsed == " ".join((text or "").split()) for i, text in enumerate(ODD_TEXTS) if i != 7)

    digests = {row.doc_id: row for row in run_digests(found).collect()}
    last = digests[len(texts) - 1]
    assert tuple(last)[1:6] == (1, 1, 34, 8, 4250)
    assert last.runs_sha256 == hashlib.sha256(b"1,34,8\n").hexdigest()
    assert last.collapsed_sha256 == hashlib.sha256(f"intro {unit} end".encode()).hexdigest()
    assert tuple(digests[0])[1:6] == (0, None, None, None, None)


def test_run_with_most_repetitions_is_named(spark):
    text = f"{'x y ' * 15}| {'p q r s ' * 12}| {'u v ' * 15}"
    assert tuple(run_digests(periodic_runs(table(spark, [text]))).where("doc_id = 0").first())[1:6] == (3, 0, 30, 2, 15000)


def test_empty_table(spark):
    assert run_digests(periodic_runs(table(spark, []).limit(0))).collect() == []
