"""Small document tables for the text operators. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, digest string, key string"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("aeioubdfgklmnrst") for _ in range(r.randint(2, 7))) for _ in range(n))


def edited(text: str, places: list[int]) -> str:
    words = text.split()
    for at in places:
        words[at] = "changed"
    return " ".join(words)


def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, nulls, repeated rows, one-word and very long texts."""
    base, passage = prose(1, 120), prose(2, 60)
    return [
        (1, base), (2, base), (3, base.upper()), (4, edited(base, [5])), (5, edited(base, [5, 40, 80])), (6, edited(base, range(0, 120, 9))),
        (7, prose(3, 30) + "\n" + passage + " " + prose(4, 10)), (8, prose(5, 80) + "\t" + passage), (9, passage), (10, prose(6, 34)), (11, prose(6, 35)),
        (12, prose(6, 35) + " end"), (13, None), (14, ""), (15, " \n "), (16, "one"), (17, "one"), (18, "One"), (19, "same " * 90), (20, prose(7, 6000)),
        (21, "Émile a vu l'été, 日本語 👍🏽 <|endoftext|> it's 123"), (22, "Émile a vu l'été"), (22, "Émile a vu l'été"), (None, prose(8, 40)), (None, None)]


def table(spark, rows=None):
    """The rows with further columns, some named like those that operators use themselves."""
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i, t, None, "s", len(t or ""), "r", "d", "k") for i, t in rows], SCHEMA).repartition(3)
