"""Byte-pair encoding by a deterministic automaton over tokens.

A merge list is compiled into an automaton that accepts exactly the token
sequences the merges produce. It starts with one state that loops on every base
symbol. Each merge ``(u, v) -> uv`` then applies one gadget: wherever ``u`` can be
read, ``uv`` can be read as well and leads where ``v`` leads, and the state behind
``u`` loses its arc for ``v``. All arcs with one label lead to one state, so a state
is named by the token read last.

A word has exactly one accepted path, found left to right by table lookups, in
time linear in the word's length. Decoding reads the arc labels.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boxline.llm.common import documents, slices

END = "\0"  # stands for the end-of-word suffix, so that it takes one character
CACHED_WORDS = 1_000_000  # a cache's entries per Python worker, about 130 bytes each
END_OF_TIME = 1 << 62


class MergeAutomaton:
    """Tokens as states, and which token may follow which."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str = ""):
        mark = (lambda t: t[: -len(suffix)] + END if t.endswith(suffix) else t) if suffix else (lambda t: t)
        self.parts: dict[str, tuple[str, str]] = {}
        self.made: dict[str, int] = {}
        self.lost: dict[tuple[str, str], int] = {}
        self.follows: dict[tuple[str, str], bool] = {}
        for at, (u, v) in enumerate(merges):
            self._gadget(at, mark(u), mark(v))
        self.follows.clear()
        self.ids = {m: i for t, i in vocab.items() if (m := mark(t)) in self.parts or len(m.rstrip(END)) <= 1}
        self.reach: dict[str, int] = {}  # by its first four characters, the longest token
        for token in self.ids:
            if len(token) > 3:
                self.reach[token[:4]] = max(len(token), self.reach.get(token[:4], 4))

    def _gadget(self, at: int, u: str, v: str) -> None:
        """Add the arcs for ``uv``; from now on ``v`` cannot follow ``u``."""
        if u + v in self.parts:
            raise ValueError(f"two merges make the same token: {u + v!r}")
        if not self.may_follow(u, v):  # earlier merges never leave these two side by side
            return
        self.parts[u + v] = u, v
        self.made[u + v] = at
        self.lost[u, v] = at

    def may_follow(self, last: str, token: str) -> bool:
        """Whether the state behind ``last`` has an arc for ``token``.

        That state began as a copy of the state behind the right part of ``last``,
        and has an arc for ``token`` only if it had one for the left part when the
        two were merged. So an arc is missing if one was lost, at the time, on the
        way down both.
        """
        key = last, token
        known = self.follows.get(key)
        if known is None:
            known = True
            state, until = last, END_OF_TIME
            while known:
                label, by = token, END_OF_TIME
                while True:
                    at = self.lost.get((state, label))
                    if at is not None and at < until and at <= by:
                        known = False
                        break
                    if label not in self.parts:
                        break
                    by, label = self.made[label], self.parts[label][0]
                if state not in self.parts:
                    break
                until, state = self.made[state], self.parts[state][1]
            if len(self.follows) >= CACHED_WORDS:
                self.follows.clear()
            self.follows[key] = known
        return known

    def encode(self, word: str) -> list[int]:
        """Token ids of one pre-split word, end mark included.

        Longer tokens are tried first. Only one path is accepted up to any place in
        the word, so a place that leads nowhere is ruled out for good.
        """
        ids, reach, may_follow = self.ids, self.reach, self.may_follow
        if word in ids:
            return [ids[word]]
        path: list[str] = []
        at, size, dead = 0, 0, set()
        while at < len(word):
            if not size:
                size = min(reach.get(word[at:at + 4], 3), len(word) - at)
            while size:
                token = word[at:at + size]
                if token in ids and at + size not in dead and (not path or may_follow(path[-1], token)):
                    break
                size -= 1
            if size:
                path.append(token)
                at, size = at + size, 0
                continue
            if not path:
                raise ValueError(f"no tokens for {word!r}")
            dead.add(at)
            at -= (size := len(path.pop()))
        return [ids[token] for token in path]


class WordEncoder:
    """A tokenizer file's normalising and splitting rules around the automaton."""

    def __init__(self, spec: str):
        rules = json.loads(spec)
        model = rules["model"]
        suffix = model.get("end_of_word_suffix") or ""
        self.automaton = MergeAutomaton(model["vocab"], [tuple(m) for m in model["merges"]], suffix)
        self.end = END if suffix else ""
        whole = Tokenizer.from_str(spec)
        self.normal, self.split = whole.normalizer, whole.pre_tokenizer
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        lower = any(n["type"] == "Lowercase" for n in rules["normalizer"]["normalizers"])
        self.case = str.lower if lower else str
        self.plain_words = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.labels = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.packed = "H" if max(self.labels) < 1 << 16 else "I"
        self.words: dict[str, bytes] = {}
        self.chunks: dict[bytes, bytes] = {}

    def _word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            if len(self.words) >= CACHED_WORDS // 2:
                self.words.clear()
            ids = self.words[word] = array(self.packed, self.automaton.encode(word + self.end)).tobytes()
        return ids

    def _chunk(self, chunk: bytes) -> bytes:
        """Packed ids of a stretch of text without white space."""
        text, ids = chunk.decode(), b""
        for part in self.special_pattern.split(text):
            if part in self.special:
                ids += array(self.packed, [self.special[part]]).tobytes()
            elif part.isascii() and part.isprintable():  # normalising changes only its case, bytes stand for themselves
                ids += b"".join(map(self._word, self.plain_words(self.case(part))))
            else:
                ids += b"".join([self._word(word) for word, _ in self.split.pre_tokenize_str(self.normal.normalize_str(part))])
        if len(chunk) < 40:
            if len(self.chunks) >= CACHED_WORDS:
                self.chunks.clear()
            self.chunks[chunk] = ids
        return ids

    def encode(self, text: str) -> array:
        """The ids of a text. Normalising and splitting never reach across white space."""
        known, ids = self.chunks.get, []
        for chunk in text.encode().split():
            found = known(chunk)
            ids.append(self._chunk(chunk) if found is None else found)
        return array(self.packed, b"".join(ids))

    def decode(self, ids: array) -> str:
        """The labels of the arcs taken, joined by a space."""
        return " ".join(map(self.labels.__getitem__, ids))


@lru_cache(maxsize=1)
def encoder(spec: str) -> WordEncoder:
    return WordEncoder(spec)


def tokenize(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode whole texts with a byte-pair tokenizer file and decode them again.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``n_tokens``, ``ids`` (the token ids as packed
    little-endian unsigned 32-bit integers) and ``decoded`` (the tokens joined by a
    space, as such a file without a decoder asks for). A null or empty text, or one
    of white space alone, has no tokens. Rows that repeat an id each keep a row.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(spec.value)
        for batch in slices(batches):
            found = [words.encode(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, found), pa.int64()),
                 pa.array([np.asarray(ids, "<u4").tobytes() for ids in found], pa.binary()),
                 pa.array(map(words.decode, found), pa.string())],
                ["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids binary, decoded string")


def token_digests(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded text."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return tokenize(documents(spark, base_dir), os.path.join(folder, "word_bpe_49k.json")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
