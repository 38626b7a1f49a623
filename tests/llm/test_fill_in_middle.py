"""Fill-in-the-middle texts against plain slicing, and exact round trips."""

from __future__ import annotations

import re
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from boxline.llm.fill_in_middle import Middle, fill_in_middle, joined, with_original
from tests.llm.cases import SCHEMA, table, texts

EXTRA = [(30, "a"), (31, "ab"), (32, "with <S> inside"), (33, "é👍🏽 日本 " * 500), (34, "<P"), (35, "cut me\n" * 9), (36, "\0 zero")]


def sliced(doc_id, text):
    """The same rules, on strings."""
    text = text or ""
    groups = re.findall("........", sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest())
    one, two, cuts, order = (int(g, 16) for g in groups[:4])
    if not text or re.search("<[PSM]>", text) or cuts % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted([one % (len(text) + 1), two % (len(text) + 1)])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_arranged_as_by_slicing(spark):
    rows = texts() + EXTRA + [(k, f"text number {k} of many") for k in range(100, 400)]
    arranged = fill_in_middle(table(spark, rows))
    found = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in arranged.collect()]
    assert sorted(found, key=repr) == sorted([(i, *sliced(i, t)) for i, t in rows], key=repr)
    assert {form for _, _, form, *_ in found} == {"plain", "psm", "spm"}
    assert all(r.output_sha256 == sha256(r.output.encode()).hexdigest() for r in arranged.collect())


def test_originals_come_back_from_form_and_output_alone(spark):
    rows = texts() + EXTRA
    arranged = fill_in_middle(table(spark, rows)).select("doc_id", "form", "output")
    back = with_original(arranged).collect()
    assert sorted(((r.doc_id, r.text) for r in back), key=repr) == sorted([(i, t or "") for i, t in rows], key=repr)
    assert all(r.restored_sha256 == sha256(r.text.encode()).hexdigest() for r in back)
    assert with_original(arranged, keep_text=False).columns == ["doc_id", "form", "restored_sha256"]


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 1 << 40), st.text(max_size=40))
def test_any_text_comes_back(doc_id, text):
    how = Middle(sentinels=("[a]", "[b]", "[c]"), percent=100, suffix_first_percent=50)
    form, pieces, *_ = how.arranged(doc_id, text)
    assert joined(how.restored(form, joined(pieces))) == text


def test_empty_table(spark):
    assert with_original(fill_in_middle(spark.createDataFrame([], SCHEMA))).count() == 0
