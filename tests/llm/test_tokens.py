"""Tokenising and packing against the tokenizer library and exact round trips."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from boxline.llm import packing
from boxline.llm.bpe_automaton import MergeAutomaton, encoder, tokenize
from boxline.llm.common import saved
from boxline.llm.packing import pack, packed_documents, plan, token_pieces
from tests.llm.cases import SCHEMA, table, texts

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
with open(WORDS, encoding="utf-8") as file:
    SPEC = file.read()
LIBRARY = Tokenizer.from_str(SPEC)
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokenize_agrees_with_the_library(spark):
    library = Tokenizer.from_file(WORDS)
    expected = []
    for doc_id, text in texts():
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, library.decode(ids, skip_special_tokens=False)))
    found = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in tokenize(table(spark), WORDS).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=60))
def test_any_text_encodes_as_in_the_library(text):
    assert list(encoder(SPEC).encode(text)) == LIBRARY.encode(text, add_special_tokens=False).ids


def test_automaton_prefers_earlier_merges():
    merges = [("a", "a"), ("b", "c"), ("a", "b"), ("aa", "b")]
    ids = {t: k for k, t in enumerate(["a", "b", "c", "aa", "bc", "ab", "aab"])}
    automaton = MergeAutomaton(ids, merges)
    names = {k: t for t, k in ids.items()}
    assert [[names[k] for k in automaton.encode(w)] for w in ("aaa", "abc", "aab", "aaab", "aabc")] == [
        ["aa", "a"], ["a", "bc"], ["aab"], ["aa", "ab"], ["aa", "bc"]]


@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 40)))
def test_plan_places_every_piece_once(histogram):
    placed, sequences = Counter(), defaultdict(list)
    for length, first, last, sequence, offset in plan(histogram, 64, groups=5):
        placed[length] += last - first
        for k in range(last - first):
            sequences[sequence + k].append((offset, length))
    assert placed == Counter(histogram)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64


def test_documents_come_back_from_packed_sequences(spark):
    library = Tokenizer.from_file(BYTES)
    pieces = token_pieces(table(spark), BYTES, end_id=2, capacity=1024).selectExpr("*", "octet_length(ids) div 4 as length")
    rows = pack(pieces, 1024).collect()
    whole = defaultdict(bytes)
    for r in sorted((r for r in rows if r.doc_id is not None and r.doc_id != 22), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(whole[r.doc_id]) // 4 and (r.piece == 0 or r.length == 1024)
        whole[r.doc_id] += r.ids
    for doc_id, text in texts():
        if doc_id is not None and doc_id != 22:
            assert np.frombuffer(whole[doc_id], "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids + [2]
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)


def test_packed_documents_hold_the_tokens_of_every_sequence(spark):
    library = Tokenizer.from_file(BYTES)
    sequences = defaultdict(list)
    for r in packed_documents(table(spark)).collect():
        sequences[r.sequence_id].append((r.offset, np.frombuffer(r.ids, "<u4").tolist()))
    filled = [[i for _, ids in sorted(pieces) for i in ids] for pieces in sequences.values()]
    assert max(map(len, filled)) <= 1024
    expected = Counter(i for _, text in texts() for i in [*library.encode(text or "", add_special_tokens=False).ids, 2])
    assert Counter(i for ids in filled for i in ids) == expected


def test_documents_are_cut_and_numbered_by_one_python_process_per_core(spark, monkeypatch):
    plans = []

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return saved(df, name)

    monkeypatch.setattr(packing, "saved", noted)
    plans.append(packed_documents(table(spark))._jdf.queryExecution().executedPlan().toString())
    assert [plan.count("MapInArrow") for plan in plans] == [1, 0, 0]
    assert "ExistingRDD" not in plans[-1]  # rows from a list are read by further Python processes


def test_packing_keeps_columns_of_any_name(spark):
    own = "doc_id long, length long, share string, own string, before int, rank int, size int, piece int, first int, sequence int"
    rows = [(k, 1 + k % 7, "s", "o", k, 2, 3, 4, 5, 6) for k in range(50)]
    packed = pack(spark.createDataFrame(rows, own).repartition(4), 8)
    assert packed.columns == [*(c.split()[0] for c in own.split(", ")), "sequence_id", "offset"]
    assert sorted(tuple(r)[:-2] for r in packed.collect()) == rows
    assert pack(packed, 8).columns == packed.columns


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert tokenize(none, WORDS).count() == 0
    assert pack(token_pieces(none, BYTES, 2, 1024).selectExpr("*", "octet_length(ids) div 4 as length"), 1024).count() == 0
