"""Byte-level byte-pair encoding by a sentencepiece model made from a rank file.

The ranks of a byte-level vocabulary become a sentencepiece model without any
training: every byte is written as one character, every token is a piece, and a
piece scores the higher the lower its rank, so that the model merges in the order
of the ranks. Texts are split into words first, as the vocabulary asks for. Decoding
looks up the bytes behind each piece.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from boxline.llm.common import documents, slices

#: How texts are split before byte-level vocabularies of this kind are applied.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

FIRST = 0x100  # byte b is written as the character FIRST + b
AS_CHARACTERS = {b: FIRST + b for b in range(256)}
CACHED_WORDS = 1_000_000  # per Python worker, about 150 bytes each
LONG_WORD = 64  # longer ones rarely come back
LONG_TEXT = 1 << 20  # characters that are split at a time
SETTLED = 0x530  # up to here every version of Unicode has the same letters, digits and spaces


def as_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(AS_CHARACTERS)


def as_bytes(piece: str) -> bytes:
    return bytes(ord(c) - FIRST for c in piece)


def read_ranks(file: str) -> dict[bytes, int]:
    """Tokens and ranks from lines of a base64 token and its rank."""
    with open(file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def model_of_ranks(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece model that merges by rank. Piece k + 1 is the k-th token by rank."""
    if missing := [b for b in range(256) if bytes([b]) not in ranks]:
        raise ValueError(f"the vocabulary has no token for the bytes {missing}")
    model = ModelProto()
    model.trainer_spec.model_type = TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(ranks) + 1
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    rules = model.normalizer_spec
    rules.name = "identity"
    rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
    model.pieces.add(piece="<unk>", score=0, type=ModelProto.SentencePiece.UNKNOWN)
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        model.pieces.add(piece=as_piece(token), score=-rank)
    return model.SerializeToString()


class Words(dict):
    """The packed ids of each word, worked out when first asked for."""

    def __init__(self, model: SentencePieceProcessor, ids: np.ndarray):
        super().__init__()
        self.model, self.ids = model, ids

    def __missing__(self, word: str) -> bytes:
        piece = as_piece(word.encode())
        whole = self.model.piece_to_id(piece)
        found = self.ids[[whole] if whole else self.model.encode(piece)].tobytes()
        if len(word) <= LONG_WORD:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = found
        return found


class PieceEncoder:
    def __init__(self, model: bytes, pattern: str = WORDS):
        pieces = SentencePieceProcessor(model_proto=model)
        scores = [-pieces.get_score(k) for k in range(len(pieces))]
        self.words = Words(pieces, np.array(scores, "<u4"))
        self.tokens = {int(scores[k]): as_bytes(pieces.id_to_piece(k)) for k in range(1, len(pieces))}
        self.find = regex.compile(pattern).findall
        self.split = Split(Regex(pattern), "removed", invert=True)
        self.stop = regex.compile(r"(?<=[!-~])(?= )")

    def _parts(self, text: str) -> Iterator[str]:
        """The text in parts of bounded length, cut between a printed character and a space, where words always end."""
        at = 0
        while len(text) - at > LONG_TEXT and (stop := self.stop.search(text, at + LONG_TEXT)):
            yield text[at:stop.start()]
            at = stop.start()
        yield text[at:] if at else text

    def _split(self, text: str) -> list[str]:
        # The two libraries know different versions of Unicode; the slower one agrees with the vocabulary's own.
        if text.isascii() or np.frombuffer(text.encode("utf-32-le"), "<u4").max() < SETTLED:
            return self.find(text)
        return [word for word, _ in self.split.pre_tokenize_str(text)]

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(b"".join(map(self.words.__getitem__, self._split(part))) for part in self._parts(text))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def tokenize_bytes(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Encode whole texts with a byte-level rank file and decode them again.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``n_tokens``, ``ids`` (packed little-endian unsigned
    32-bit integers) and ``decoded`` (the bytes behind the ids, equal to the text in
    UTF-8). A null or empty text has no tokens. Rows that repeat an id each keep a row.
    """
    model = docs.sparkSession.sparkContext.broadcast(model_of_ranks(read_ranks(ranks_file)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(model.value)
        for batch in slices(batches):
            found = [words.encode(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(ids) // 4 for ids in found], pa.int64()), pa.array(found, pa.binary()),
                 pa.array(map(words.decode, found), pa.binary())], ["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids binary, decoded binary")


def byte_token_digests(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level token counts of all documents, with digests of their ids and of the decoded bytes."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return tokenize_bytes(documents(spark, base_dir), os.path.join(folder, "byte_bpe_50k.tiktoken")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
