"""Token counts, packing and piece encoding against the tokenizer libraries."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cinerank.llm.piece_encoding import PieceModel, decode_pieces, encode_pieces
from cinerank.llm.sequence_packing import best_fit, byte_encoder, drain_bins, pack_documents
from cinerank.llm.token_counts import RankMerger, TokenCounter, count_tokens

from .helpers import ODD_TEXTS, by_id, table

FOLDER = os.environ["TOKENIZER_DIR"]
SPECIAL = ["<|endoftext|> and <|startoftext|>x", "it's I'LL don't", "aaaaaaa aaaa", "é 1234 ²½"]


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(f"{FOLDER}/{name}")


def unigram_library() -> sentencepiece.SentencePieceProcessor:
    """The library with the same pieces, switched to its unigram model: field 3 of the
    trainer section (field 2) of the model file names the kind of model."""
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as file:
        data = bytearray(file.read())

    def number(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            shift, at = shift + 7, at + 1
            if data[at - 1] < 128:
                return value, at

    at = 0
    while at < len(data):
        field, start = number(at)
        size, start = number(start)
        inner = start
        while field >> 3 == 2 and inner < start + size:
            kind, place = number(inner)
            value, after = (0, place + 4) if kind & 7 == 5 else number(place)
            if kind >> 3 == 3:
                data[place] = 1
            inner = after + (value if kind & 7 == 2 else 0)
        at = start + size
    return sentencepiece.SentencePieceProcessor(model_proto=bytes(data))


def test_token_counts_equal_the_library(spark):
    texts = ODD_TEXTS + SPECIAL
    known = library("word_bpe_49k.json")
    got = by_id(count_tokens(table(spark, texts), f"{FOLDER}/word_bpe_49k.json"))
    for i, text in enumerate(texts):
        tokens = len(known.encode(text or "", add_special_tokens=False).ids)
        assert tuple(got[i])[1:] == (len((text or "").encode()), tokens, tokens > 2048)
    assert got[None].n_tokens == 1


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(st.characters(codec="latin-1"), max_size=60), max_size=5))
def test_merging_many_words_at_once_equals_the_library(texts):
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as file:
        counter = TokenCounter(RankMerger(file.read()))
    known = library("word_bpe_49k.json")
    assert counter.count(texts) == [len(known.encode(text, add_special_tokens=False).ids) for text in texts]


def test_packed_sequences_hold_every_token_once(spark):
    texts = ODD_TEXTS + SPECIAL
    known = library("byte_bpe_50k.json")
    rows = pack_documents(table(spark, texts), byte_encoder(FOLDER), capacity=512).collect()
    for i, text in enumerate(texts):
        ids = np.array([*known.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        pieces = sorted((row for row in rows if row.doc_id == i), key=lambda row: row.piece)
        assert [row.piece for row in pieces] == list(range(len(pieces)))
        assert all(row.length == 512 for row in pieces[1:]) and sum(row.length for row in pieces) == len(ids)
        for row in pieces:
            assert row.ids_crc32 == zlib.crc32(ids[row.start:row.start + row.length].tobytes())
    sequences: dict = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) == -(-sum(row.length for row in rows) // 512)
    assert pack_documents(table(spark, []).limit(0), byte_encoder(FOLDER)).count() == 0


def test_search_empties_a_bin_that_best_fit_leaves():
    # Best fit needs four bins of 60, three are enough.
    lengths = [44, 24, 24, 22, 21, 17, 8, 8, 6, 6]
    first = best_fit(lengths, 60)
    final = drain_bins([list(members) for members in first], lengths, 60)
    assert len(first) == 4 and len(final) == 3
    assert sorted(i for members in final for i in members) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in members) <= 60 for members in final)


def test_search_reaches_beyond_the_emptiest_bins():
    # Best fit pairs the longest pieces; three pieces fit into nearly every bin.
    lengths = [600 + i * 37 % 161 for i in range(2048)]
    final = drain_bins(best_fit(lengths, 2048), lengths, 2048)
    assert len(final) <= 1.02 * len(lengths) / 3
    assert sorted(i for members in final for i in members) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in members) <= 2048 for members in final)


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    texts, known = ODD_TEXTS[:7] + SPECIAL + ["🦙 new\nline"], unigram_library()
    file = f"{FOLDER}/piece_bpe_32k.model"
    encoded = encode_pieces(table(spark, texts), file)
    got, decoded = by_id(encoded), by_id(decode_pieces(encoded, file))
    for i, text in enumerate(texts):
        assert got[i].pieces == known.encode(text or "") and got[i].restored
        assert decoded[i].text == (text or "")


@pytest.mark.parametrize("text", ["  a  b ", "tab\tand more", "\U0001f999"])
def test_decoding_restores_white_space_and_bytes(text):
    model = PieceModel(f"{FOLDER}/piece_bpe_32k.model")
    assert model.decode(model.encode(text).tolist()) == text
