"""Exact copies, near copies and shared passages against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np

from boxline.llm.exact_dedup import DigestIndex, drop_copies
from boxline.llm import ngram_join
from boxline.llm.common import maybe_in
from boxline.llm.components import connected
from boxline.llm.ngram_join import keep_one_of_each, near_duplicates
from boxline.llm.substring_dedup import drop_repeated, marking_runs, marks, maybe_repeated, repeated_cells, run_hashes
from boxline.llm.suffix_dedup import shared_passages
from tests.llm.cases import SCHEMA, WORD, edited, prose, table, texts

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_exact_copies_keep_the_largest_id(spark, scratch_dir):
    groups = defaultdict(list)
    for doc_id, text in texts():
        groups[(text or "").translate(FOLD)].append(doc_id)
    expected = [(i, max((x for x in ids if x is not None), default=None), len(ids)) for ids in groups.values() for i in ids]
    found = DigestIndex(spark, f"{scratch_dir}/index", buckets=3).add(table(spark))
    assert rows(found, "doc_id", "keep_id", "group_size") == sorted(expected, key=repr)


def test_index_remembers_earlier_batches(spark, scratch_dir):
    folder = f"{scratch_dir}/index"
    first = table(spark, [(1, "a"), (2, "b"), (3, "A")])
    assert rows(DigestIndex(spark, folder, buckets=2).add(first), "doc_id", "kept") == [(1, False), (2, True), (3, True)]
    spark.sql(f"DROP TABLE {DigestIndex(spark, folder).table}")  # another session knows only the folder
    later = DigestIndex(spark, folder, buckets=2)
    second = table(spark, [(8, "a"), (9, "c")])
    for _ in range(2):  # a batch that is added again after a crash changes nothing
        outcome = rows(later.add(second), "doc_id", "keep_id")
        assert outcome == [(8, 3), (9, 9)]
        assert later.rows().count() == 3


def test_dropping_copies_keeps_columns_and_one_of_repeated_rows(spark, scratch_dir):
    kept = drop_copies(table(spark), DigestIndex(spark, f"{scratch_dir}/index", buckets=3))
    assert kept.columns == table(spark).columns
    assert len({(r.text or "").translate(FOLD) for r in kept.collect()}) == kept.count() == len({(t or "").translate(FOLD) for _, t in texts()})


def shingles(text):
    words = WORD.findall((text or "").translate(FOLD))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def smallest_linked(given):
    """The smallest id that links lead to, from all pairs."""
    sets = {i: shingles(t) for i, t in given}
    label = {i: i for i in sets}
    links = [(a, b) for a, x in sets.items() for b, y in sets.items() if a < b and x and 100 * len(x & y) >= 75 * len(x | y)]
    while any(label[a] != label[b] for a, b in links):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicates_match_all_pairs(spark):
    given = [(i, t) for i, t in texts() if i is not None]
    label = smallest_linked(given)
    found = near_duplicates(table(spark, given))
    assert rows(found, "doc_id", "n_shingles", "component_id") == sorted(((i, len(shingles(t)), label[i]) for i, t in given), key=repr)
    kept = keep_one_of_each(table(spark, given))
    assert {r.doc_id for r in kept.collect()} == set(label.values()) and kept.columns == table(spark).columns


def test_first_keys_tell_texts_that_have_near_copies():
    """A set shares more of its first keys with a near copy than it may have alone, and they are far fewer than all."""
    for n in (40, 120, 330, 1200):
        base = prose(n, n)
        one, other = (ngram_join.shingles(text) for text in (base, edited(base, range(0, n, 45))))
        for band in set(ngram_join.bands(len(one))) & set(ngram_join.bands(len(other))):
            whole = [ngram_join.segment_keys(items, band)[0] for items in (one, other)]
            first = [ngram_join.first_keys(keys, len(items), band) for keys, items in zip(whole, (one, other))]
            for keys, rest, items in ((*first, one), (*first[::-1], other)):
                assert len(np.setdiff1d(keys, rest)) <= ngram_join.may_differ(len(items), band)
            assert len(first[0]) < 0.85 * len(whole[0])


def test_near_duplicates_in_families_of_copies(spark):
    """Copies of one text that are unlike it, but like each other in what they changed, left out or added."""
    r, given = random.Random(3), []
    for n in (60, 150, 700):  # the longest are compared by a sample of their shingles first
        base = prose(n, n).split()
        for share in (0.01, 0.02, 0.03, 0.05, 0.06, 0.08) * 2:
            child = [prose(r.randrange(10**9), 1) if r.random() < share else w for w in base]
            cut = r.randrange(n // 2)
            for text in (child, child[: n - r.randrange(n // 2)], base[cut:], base[cut + n // 50:], [*child, *prose(r.randrange(40), n // 4).split()]):
                given.append(" ".join(text))
                given.append(edited(given[-1], r.sample(range(len(text)), n // 60)))
    r.shuffle(given)
    given = list(enumerate(given))
    label = smallest_linked(given)
    assert 10 < len(set(label.values())) < 300
    assert rows(near_duplicates(table(spark, given)), "doc_id", "component_id") == sorted(label.items(), key=repr)


def test_near_copies_with_a_common_passage_are_compared_directly(spark, monkeypatch):
    """Pairs of near copies that all hold one passage need no list of what they changed in a set that stands for all."""
    passage, given, listed = prose(1, 70), [], []
    for k in range(30):
        own = prose(100 + k, 120)
        given += [(2 * k, f"{own} {passage}"), (2 * k + 1, f"{edited(own, [50])} {passage}")]

    def changed_alike(compared, groups, find=ngram_join.changed_alike):
        listed.append(compared.selectExpr("sum(size(added) + size(removed))").first()[0])
        return find(compared, groups)

    monkeypatch.setattr(ngram_join, "changed_alike", changed_alike)
    assert rows(near_duplicates(table(spark, given)), "doc_id", "component_id") == sorted(((i, i // 2 * 2) for i, _ in given), key=repr)
    assert listed == [0]


def test_values_that_may_be_in_a_table(spark):
    keys = spark.createDataFrame([(k * 7,) for k in range(300)] + [(None,)], "n long")
    given = spark.range(21000).selectExpr("id as m").unionByName(spark.createDataFrame([(None,)], "m long"))
    found = {r.m for r in given.where(maybe_in(keys, "n", "m")).collect()}
    assert found >= {None, *range(0, 2100, 7)} and len(found) < 320


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 20)] + [(40, 30)], "a long, b long")
    assert rows(connected(links), "node", "component") == sorted([(k, 1) for k in range(1, 21)] + [(30, 30), (40, 30)], key=repr)


def test_repeated_windows_are_removed(spark):
    words = [(i, WORD.findall(t or "")) for i, t in texts()]
    seen = Counter(tuple(w[k:k + 35]) for _, w in words for k in range(len(w) - 34))
    expected = []
    for doc_id, w in words:
        gone = {at for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for at in range(k, k + 35)}
        expected.append((doc_id, len(w), len(gone), " ".join(x for at, x in enumerate(w) if at not in gone)))
    assert rows(drop_repeated(table(spark)), "doc_id", "n_words", "n_removed", "kept") == sorted(expected, key=repr)
    # A sketch so small that nearly every window seems repeated changes nothing.
    assert rows(drop_repeated(table(spark), most_bits=16), "doc_id", "n_words", "n_removed", "kept") == sorted(expected, key=repr)


def test_a_small_sketch_still_rules_out_most_unrepeated_windows(spark):
    repeated, size, bits = prose(1, 400), 35, 13
    clean = [prose(100 + k, 2000) for k in range(10)]
    docs = table(spark, [*enumerate(clean), (50, repeated), (51, f"{prose(7, 50)} {repeated}")])
    sketch = repeated_cells(docs, size, bits)
    assert maybe_repeated(marks(repeated, size), sketch, bits).all()
    assert np.mean([maybe_repeated(marks(text, size), sketch, bits).mean() for text in clean]) < 0.15


def test_marks_are_the_least_runs_of_their_windows():
    for n in (0, 10, 34, 35, 36, 300):
        text = prose(n, n) if n != 300 else "same words again and " * 75
        runs = run_hashes(text, 35)
        windows = [runs[k:k + 24] for k in range(max(0, n - 34))]
        assert marks(text, 35).tolist() == [w.min() for w in windows]
        places = {k + at for k, w in enumerate(windows) for at in np.flatnonzero(w == w.min())}
        assert marking_runs(text, 35).tolist() == runs[sorted(places)].tolist()


def assert_shared_passages(spark, given):
    words = [(i, WORD.findall(t or "")) for i, t in given if i is not None]
    owners = defaultdict(set)
    for doc_id, w in words:
        for k in range(len(w) - 49):
            owners[tuple(w[k:k + 50])].add(doc_id)
    expected = {(i, at) for i, w in words for k in range(len(w) - 49) if len(owners[tuple(w[k:k + 50])]) > 1 for at in range(k, k + 50)}
    found = shared_passages(table(spark, given)).collect()
    assert {(r.doc_id, at) for r in found for at in range(r.first_word, r.first_word + r.n_words)} == expected


def test_shared_passages_cover_what_documents_share(spark):
    assert_shared_passages(spark, texts())


def test_passage_repeated_in_one_document_and_once_in_another(spark):
    passage = prose(1, 60)
    many = " ".join(f"{prose(100 + k, 30)} {passage}" for k in range(100))
    assert_shared_passages(spark, [(1, many), (2, f"{prose(2, 40)} {passage} {prose(3, 40)}")])


def test_passages_around_common_boilerplate(spark):
    common = prose(1, 45)
    before = [prose(1000 + k // 2 if k < 40 else 1000 + k, 10) for k in range(300)]  # the first forty in pairs
    assert_shared_passages(spark, [(k, f"{prose(2000 + k, 30)} {b} {common} {prose(3000 + k, 30)}") for k, b in enumerate(before)])


def test_passages_shared_with_different_documents_overlap(spark):
    given = []
    for k in range(60):
        w = prose(k, 100).split()
        given += [(3 * k, " ".join(w)), (3 * k + 1, " ".join([*w[:50], prose(500 + k, 30)])), (3 * k + 2, " ".join([prose(700 + k, 30), *w[20:80]]))]
    assert_shared_passages(spark, given)


def test_empty_tables(spark, scratch_dir):
    none = spark.createDataFrame([], SCHEMA)
    assert DigestIndex(spark, f"{scratch_dir}/index", buckets=2).add(none).count() == 0
    for job in (near_duplicates, drop_repeated, shared_passages):
        assert job(none).count() == 0


def test_clean_texts_stay_whole(spark):
    clean = table(spark, [(k, prose(100 + k, 200)) for k in range(8)])
    assert shared_passages(clean).count() == 0 and drop_repeated(clean).where("n_removed > 0").count() == 0
