"""Byte-level encoding against the library that the rank files are made for."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from boxline.llm import piece_bpe
from boxline.llm.piece_bpe import WORDS, PieceEncoder, model_of_ranks, read_ranks, tokenize_bytes
from tests.llm.cases import SCHEMA, table, texts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=read_ranks(RANKS), special_tokens={})


@pytest.fixture(scope="module")
def own():
    return PieceEncoder(model_of_ranks(read_ranks(RANKS)))


def ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def test_documents_encode_as_in_the_library(spark, library):
    found = [(r.doc_id, r.n_tokens, ids(r.ids), bytes(r.decoded)) for r in tokenize_bytes(table(spark), RANKS).collect()]
    expected = [(i, len(e := library.encode_ordinary(t or "")), e, (t or "").encode()) for i, t in texts()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=80))
def test_any_text_encodes_as_in_the_library(library, own, text):
    packed = own.encode(text)
    assert ids(packed) == library.encode_ordinary(text)
    assert own.decode(packed) == text.encode()


def test_every_character_is_split_as_in_the_library(library, own):
    every = "".join(f"a{chr(c)}1" for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    for at in range(0, len(every), 300_000):
        assert ids(own.encode(every[at:at + 300_000])) == library.encode_ordinary(every[at:at + 300_000])


def test_long_texts_are_cut_only_between_words(library, own, monkeypatch):
    monkeypatch.setattr(piece_bpe, "LONG_TEXT", 50)
    for text in ("it's  a   test \n of cuts, 12 34! " * 40, "x" * 500, " " * 500, ("é" * 70 + " ") * 5):
        assert ids(own.encode(text)) == library.encode_ordinary(text)


def test_a_vocabulary_without_all_bytes_is_refused():
    with pytest.raises(ValueError, match="no token"):
        model_of_ranks({b"a": 0})


def test_empty_table(spark):
    assert tokenize_bytes(spark.createDataFrame([], SCHEMA), RANKS).count() == 0
