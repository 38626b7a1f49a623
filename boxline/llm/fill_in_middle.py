"""Fill-in-the-middle training texts by piece tables.

A document is a list of pieces, each naming a stretch of a buffer that never
changes: the text itself, or one sentinel. Cutting splits a piece, arranging puts
the pieces in another order, and a digest reads the stretches one by one, so a long
text is not copied at each step. The original comes back by cutting an arranged
text at its sentinels and putting the pieces in the opposite order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.llm.common import documents, slices


class Piece(NamedTuple):
    """A stretch of a buffer, in bytes."""

    buffer: memoryview
    start: int
    end: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return Piece(self.buffer, self.start, self.start + at), Piece(self.buffer, self.start + at, self.end)

    def view(self) -> memoryview:
        return self.buffer[self.start:self.end]


def whole(data: bytes) -> Piece:
    return Piece(memoryview(data), 0, len(data))


def joined(pieces: Iterable[Piece]) -> str:
    return str(b"".join(piece.view() for piece in pieces), "utf-8")


def digest(pieces: Iterable[Piece]) -> str:
    state = sha256()
    for piece in pieces:
        state.update(piece.view())
    return state.hexdigest()


@dataclass(frozen=True)
class Middle:
    """How texts are cut and arranged.

    ``sentinels`` stand before the prefix, the suffix and the middle. Of a hundred
    texts that can be cut, ``percent`` are, and of a hundred of those
    ``suffix_first_percent`` start with the suffix. ``seed`` and the document's id
    alone decide on each text.
    """

    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1

    #: The order of prefix, suffix and middle in each form.
    ORDERS = {"psm": (0, 1, 2), "spm": (1, 0, 2)}

    def arranged(self, doc_id: int | None, text: str) -> tuple[str, list[Piece], int | None, int | None]:
        """Form, pieces, and the characters of prefix and middle."""
        data = text.encode()
        table = whole(data)
        draws = sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        one, two, cuts, order = (int.from_bytes(draws[k:k + 4], "big") for k in (0, 4, 8, 12))
        if not text or cuts % 100 >= self.percent or any(mark in text for mark in self.sentinels):
            return "plain", [table], None, None
        first, last = sorted((one % (len(text) + 1), two % (len(text) + 1)))
        form = "spm" if order % 100 < self.suffix_first_percent else "psm"
        in_bytes = (first, last) if len(data) == len(text) else (len(text[:first].encode()), len(text[:last].encode()))
        rest, suffix = table.cut(in_bytes[1])
        prefix, middle = rest.cut(in_bytes[0])
        parts = prefix, suffix, middle
        return form, [p for k in self.ORDERS[form] for p in (whole(self.sentinels[k].encode()), parts[k])], first, last - first

    def restored(self, form: str, output: str) -> list[Piece]:
        """The pieces of the original text, cut out of an arranged one."""
        data = output.encode()
        if form == "plain":
            return [whole(data)]
        parts: dict[int, Piece] = {}
        order = self.ORDERS[form]
        marks = [self.sentinels[k].encode() for k in order]
        rest, at = whole(data), 0
        for k, mark, following in zip(order, marks, [*marks[1:], None]):
            start = at + len(mark)
            at = len(data) if following is None else data.index(following, start)
            _, rest = rest.cut(start - rest.start)
            parts[k], rest = rest.cut(at - start)
        return [parts[0], parts[2], parts[1]]


def fill_in_middle(docs: DataFrame, how: Middle = Middle()) -> DataFrame:
    """Rearrange each text so that a model learns to fill in its middle.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``n`` (characters of the text), ``form``, ``prefix_chars``,
    ``middle_chars``, ``output`` and ``output_sha256``. Cuts fall between any two
    characters, also at either end, so each part may be empty. Form ``plain`` leaves a
    text as it is: an empty or null one, one that holds a sentinel, and the share that
    is not to be cut. Rows that repeat an id are all cut by the same draw; a null id
    draws like an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                form, pieces, prefix, middle = how.arranged(doc_id, text or "")
                rows.append((doc_id, len(text or ""), form, prefix, middle, joined(pieces), digest(pieces)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string")


def with_original(arranged: DataFrame, how: Middle = Middle(), keep_text: bool = True) -> DataFrame:
    """Add ``text`` and ``restored_sha256``, rebuilt from the columns ``form`` and ``output`` alone.

    With ``keep_text=False`` only the digest is made, and ``output`` is left out too.
    Other columns stay. ``how`` must be what the texts were arranged with.
    """
    kept = [c for c in arranged.columns if c not in ("text", "restored_sha256") and (keep_text or c != "output")]
    schema = arranged.select(*kept).schema.add("restored_sha256", "string")
    if keep_text:
        schema = schema.add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            originals = [how.restored(*row) for row in zip(batch.column("form").to_pylist(), batch.column("output").to_pylist())]
            made = {"restored_sha256": pa.array(map(digest, originals), pa.string())}
            if keep_text:
                made["text"] = pa.array(map(joined, originals), pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *made.values()], [*kept, *made])

    return arranged.mapInArrow(run, schema)


def middle_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents rearranged, with digests of the new texts and of the texts rebuilt from them."""
    return with_original(fill_in_middle(documents(spark, base_dir)), keep_text=False)
