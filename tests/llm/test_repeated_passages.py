"""Removal of repeated passages against a search by brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cinerank.llm import repeated_passages
from cinerank.llm.repeated_passages import level_lengths, remove_repeated_passages
from cinerank.llm.texts import word_grams, word_hashes
from tests.llm.helpers import ODD_TEXTS, by_id, table


def kept_texts(rows: list[tuple], window: int) -> list[tuple]:
    """Compares every window with all windows of documents with a smaller id."""
    docs = [(key, (text or "").split()) for key, text in rows]
    first = {}
    for key, words in docs:
        for i in range(len(words) - window + 1):
            gram = tuple(words[i:i + window])
            first[gram] = min(first.get(gram, key), key)
    result = []
    for key, words in docs:
        gone = {k for i in range(len(words) - window + 1) if first[tuple(words[i:i + window])] < key for k in range(i, i + window)}
        result.append((key, len(words), len(gone), " ".join(word for i, word in enumerate(words) if i not in gone)))
    return sorted(result)


@pytest.mark.parametrize("window", [1, 3, 13, 30])
def test_removed_passages_equal_brute_force(spark, window):
    # Made-up texts that quote each other; some ids are repeated.
    chance = random.Random(window)
    texts = []
    for _ in range(120):
        words = [f"w{chance.randrange(300)}" for _ in range(chance.randrange(60))]
        if texts and chance.random() < 0.7:
            quoted = chance.choice(texts)
            start = chance.randrange(len(quoted) + 1)
            words[len(words) // 2:len(words) // 2] = quoted[start:start + chance.randrange(60)]
        texts.append(words)
    rows = [(chance.randrange(100), " ".join(words)) for words in texts]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), window)
    assert sorted(map(tuple, got.collect())) == kept_texts(rows, window)


def test_documents_of_a_block_are_compared_with_each_other():
    found = [(i, np.unique(word_grams(word_hashes([b"%d" % ((i * 7 + k) % 40) for k in range(20)]), 3))) for i in range(30)]
    for last in (False, True):
        first, known = ([column.to_pylist() for column in part] for part in repeated_passages._compare_block(
            [i for i, _ in found], [sequences for _, sequences in found], last))
        holders = {}
        for i, sequences in found:
            for sequence in sequences.view(np.int64).tolist():
                holders.setdefault(sequence, []).append(i)
        assert dict(zip(first[1], first[0], strict=True)) == {sequence: min(ids) for sequence, ids in holders.items()}
        expected = {(i, sequence) for sequence, ids in holders.items() if len(ids) > 1 for i in ids[last:]}
        assert {(i, sequence) for i, some in zip(known[0], known[2], strict=True) for sequence in some} == expected


def test_odd_texts_and_rows_without_id(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    frame = table(spark, [*ODD_TEXTS, passage, f"x {passage} y"])
    frame = frame.unionByName(spark.createDataFrame([(None, f"{passage} z", "", 1)], frame.schema))
    got = by_id(remove_repeated_passages(frame.where("doc_id IS NOT NULL OR text <> 'one'"), 13))
    assert (got[10].n_words, got[10].n_removed, got[10].kept) == (22, 20, "x y")
    assert got[None].kept == "z"
    assert all(got[i].kept == " ".join((text or "").split()) for i, text in enumerate(ODD_TEXTS))


def test_empty_table(spark):
    assert remove_repeated_passages(table(spark, []).limit(0)).collect() == []


def test_levels_at_most_double():
    for window in range(1, 200):
        lengths = level_lengths(window)
        assert lengths[-1] == window
        assert all(short < long <= 2 * short for short, long in zip(lengths, lengths[1:], strict=False))
