"""Quality, page text, personal data and neighbours: held-out accuracy, made-up cases and brute force."""

from __future__ import annotations

import re
import time

import numpy as np

from boxline.llm.html_text import extract_text, page_text, read_page, train
from boxline.llm.neighbours import nearest
from boxline.llm.page_layouts import LAYOUTS, labelled_pages
from boxline.llm.pii import replace_personal_data
from boxline.llm.quality import keep_good, score_documents
from tests.llm.cases import SCHEMA, prose, table


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_quality_on_documents_without_a_label(spark):
    docs = [(k, prose(k, 60).capitalize() if k % 3 else (prose(k, 4).upper() + "!! ") * 12) for k in range(240)] + [(900, None), (901, "")]
    known = labels(spark, [(k, int(k % 3 > 0)) for k in range(120)] + [(5, None), (7, 0), (7, 1), (None, 1), (5000, 0)])
    scored = {r.doc_id: r.kept for r in score_documents(table(spark, docs), known).collect()}
    assert len(scored) == len(docs)
    assert np.mean([scored[k] == (k % 3 > 0) for k in range(120, 240)]) > 0.97
    assert keep_good(table(spark, docs), known).columns == table(spark).columns


def test_without_labels_all_is_kept(spark):
    docs = table(spark, [(1, "a b"), (2, None)])
    assert keep_good(docs, labels(spark, [])).count() == 2
    assert [r.kept for r in score_documents(docs, labels(spark, [])).collect()] == [True, True]


def test_page_text_on_layouts_left_out_of_training():
    right = total = 0
    for held in range(len(LAYOUTS) - 1):
        pages = labelled_pages()
        model = train(p for k, p in enumerate(pages) if k // 3 != held)
        for source in pages[3 * held: 3 * held + 3]:
            page, known = read_page(source), []
            for node in page.nodes:
                known.append({"text": 1, "other": 0}.get(node.label or "", known[node.parent] if known else 0))
            chances = model.marginals(page.nodes)
            right += sum((chances[at] > 0.5) == known[at] for at, _ in page.blocks)
            total += len(page.blocks)
    assert right / total > 0.8


def test_marginals_match_all_labellings():
    model = train(labelled_pages())
    nodes = read_page("<article><h1>Title</h1><p>Some words, and more.</p></article><footer>x</footer>").nodes
    from boxline.llm.html_text import features
    weight = np.zeros(len(nodes))
    for code in range(2 ** len(nodes)):
        y = [code >> k & 1 for k in range(len(nodes))]
        score = sum(model.weights[f] for k, n in enumerate(nodes) if y[k] for f in features(n)) + sum(
            model.pair[y[n.parent]][y[k]] for k, n in enumerate(nodes) if k)
        weight += np.exp(score) * np.array([*y])
        total = np.exp(score) + (total if code else 0)
    assert np.allclose(weight / total, model.marginals(nodes), atol=1e-6)


def test_odd_pages(spark):
    model = train(labelled_pages())
    source = ("<article><h1>A&amp;B</h1><p>First  line,<br>with &eacute; and <b>more<p>Second, " + "long. " * 40
              + "</article><script>var x = '<p>no</p>'</script><footer>Imprint</footer>")
    assert page_text(source, model) == "A&B\n\nFirst line, with é and more\n\nSecond, " + ("long. " * 40).strip()
    odd = [(1, "u", None, 1), (2, None, "", 1), (3, "u", "<", 1), (4, "u", "</p></div><p", 1), (5, "u", "<!--", 1), (None, None, "<div>" * 3000, 1)]
    assert extract_text(spark.createDataFrame(odd, "page_id long, url string, html string, text int"), model).count() == 6


def test_formulas_and_fallback_text_stay():
    page = read_page("<p>Area <math><mi>a</mi><mo>=</mo><mn>2</mn></math>, see <object data='c.svg'>a chart</object>.</p>")
    assert [text for _, text in page.blocks] == ["Area a=2, see a chart."]


def test_malformed_markup_loses_no_text():
    def blocks(source):
        return [text for _, text in read_page(source).blocks]
    assert blocks('<article><p class="x"">One</p><p title=it\'s>Two</p><p title="a > b">Three</p></article>') == ["One", "Two", "Three"]
    assert blocks("<article><p>One <button>Share</p><p>Two <button>Like</button> too</p></article>") == ["One", "Two too"]
    assert blocks("<article><p>One<noscript> and two</noscript></p><select><option>A</select><p>Three</p></article>") == ["One and two", "Three"]
    assert blocks('<article><p title="never closed>One</p><p>Two</p></article>') == ["One", "Two"]
    assert blocks("<button><div>Menu</div></button><svg><title>x</title><text>y</text></svg><p>One</p>") == ["One"]


def test_time_grows_with_the_page():
    def seconds(source):
        start = time.process_time()
        read_page(source)
        return time.process_time() - start
    for part in ('<a "', '<a x="', "<a x='", "<p x=", "<title>", "<!--", "<button>", "<", "</"):
        seconds(part * 2_000)
        assert seconds(part * 80_000) < 20 * seconds(part * 20_000) + 0.5, part


def test_personal_data_gets_consistent_surrogates(spark):
    # All people, numbers and secrets are made up for the test.
    text = ("Mail Ann.Lee@mail.example.com, call +1 (988) 555-2485, card 4111 1111 1111 1111, host 10.20.30.40, "
            'password=abc123def456 and Mrs Smith. Version 1.2, year 2024.')
    out = {r.doc_id: r.text for r in replace_personal_data(
        table(spark, [(1, text), (2, "again ann.lee@MAIL.example.com or 4111-1111-1111-1111"), (3, None), (4, "nothing here"), (4, "nothing here")]), "k").collect()}
    assert out[3] is None and out[4] == "nothing here"
    shape = (r"Mail ([A-Z][a-z]+\.[A-Z][a-z]+@[a-z.]+\.com), call \+1 \((\d{3})\) \d{3}-\d{4}, card (4\d{3} \d{4} \d{4} \d{4}), host (\d+\.){3}\d+, "
             r"password=[a-z]{3}\d{3}[a-z]{3}\d{3} and Mrs [A-Z][a-z]+a\. Version 1\.2, year 2024\.")
    found = re.fullmatch(shape, out[1])
    assert found, out[1]
    for old in ("Lee", "2485", "1111 1111", "10.20.30.40", "abc123", "Smith"):
        assert old not in out[1]
    digits = [int(d) for d in found[3] if d != " "]
    assert sum(d if k % 2 else 2 * d - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0
    assert found[1].lower() in out[2].lower() and found[3].replace(" ", "-") in out[2]


def test_distinct_values_stay_distinct(spark):
    docs = table(spark, [(k, f"from 10.0.{k // 250}.{k % 250 + 1} on") for k in range(3000)])
    assert replace_personal_data(docs, "k").select("text").distinct().count() == 3000


def test_people_with_short_or_double_names_stay_distinct(spark):
    # All names and the masked password are made up for the test.
    letters = "bcdfghklmnprstvwxz"
    short = [f"Ms {a.upper()}{b}" for a in letters for b in "iu"]
    double = [f"Ms {a.upper()}{b} {c.upper()}{d}" for a in letters for b in "iu" for c in letters for d in "ou"]
    found = [r.text for r in replace_personal_data(table(spark, list(enumerate([*short, *double, "password=******"]))), "k").collect()]
    assert len(set(found)) == len(short) + len(double) + 1
    assert not set(found) & {*short, *double, "password=******"}


def test_people_keep_their_surrogate_without_a_title(spark):
    # All people are made up for the test.
    text = "Mrs Anna Smith came. Anna Smith's hat, Mrs Smith, Smith and Anna; Smithson and Annabel stay, as does Mr Jean-Luc O'Brien."
    out = {r.doc_id: r.text for r in replace_personal_data(table(spark, [(1, text), (2, "Anna Smith is someone else here.")]), "k").collect()}
    found = re.fullmatch(r"Mrs (\w+) (\w+) came\. \1 \2's hat, Mrs \2, \2 and \1; Smithson and Annabel stay, as does Mr (\S+) (\S+)\.", out[1])
    assert found and not {"Anna", "Smith", "Jean-Luc", "O'Brien"} & set(found.groups()), out[1]
    assert out[2] == f"{found[1]} {found[2]} is someone else here."


def test_people_and_numbers_are_told_from_other_text(spark):
    # All people and numbers are made up for the test.
    private = ["Anna Smith", "Dr Jane Miller", "Dr. Miller", "Peter Brown", "Call 555-2485", "call 733-2485", "078-05-1120", "(212) 555-0147", "212-555-0147",
               "030 1234 5678", "4111 1111 1111 1111"]
    public = ["Seasons 2019 2020 2021", "ISBN 978-0-306-40615-7", "ISBN 978-0-14-044913-6", "Sizes 100 200 3000", "Order 4111111111111112", "Order 12-3456-7890", "pages 210-2040",
              "Drive to New York", "Peter's Church", "San Francisco", "1914-07-28", "12,345,678.90"]
    docs = table(spark, list(enumerate([f"So {x} it is." for x in private + public])))
    out = {r.doc_id: r.text for r in replace_personal_data(docs, "k").collect()}
    for k, value in enumerate(private + public):
        assert (out[k] != f"So {value} it is.") == (k < len(private)), out[k]
        assert k >= len(private) or not set(re.findall(r"[A-Z]\w{3,}|\d{4,}", value.replace("Call", ""))) & set(re.findall(r"\w+", out[k]))


def test_names_in_capitals_are_the_same_names(spark):
    # All people are made up for the test.
    out = [r.text for r in replace_personal_data(table(spark, [(1, "Mr Brown"), (2, "MR BROWN"), (3, "Mrs Green"), (4, "MRS GREEN")]), "k").orderBy("doc_id").collect()]
    assert out[0].upper() == out[1] and out[2].upper() == out[3] and "BROWN" not in out[1] and "GREEN" not in out[3]


def test_more_forms_of_numbers_and_addresses(spark):
    # All numbers and addresses are made up for the test.
    same = [["+15551234567", "+1 555 123-4567"], ["+33 1 23 45 67 89", "01 23 45 67 89", "+33123456789"], ["+49 170 1234567"],
            ["2001:db8::8a2e:370:7334", "2001:0DB8:0:0:0:8a2e:0370:7334"], ["::1"], ["fe80::1"]]
    given = [(k, f"at:{v} ok") for k, v in enumerate(v for group in same for v in group)]
    kept = [(100, "at 12:30:45, std::vector a::b, 00:1b:44:11:3a:b7, 1+12345 and 10 20 30")]
    out = {r.doc_id: r.text for r in replace_personal_data(table(spark, given + kept), "k").collect()}
    assert out[100] == kept[0][1]
    k = 0
    for group in same:
        bodies = set()
        for value in group:
            assert re.fullmatch(r"at:[+0-9a-f:. -]+ ok", out[k]) and value not in out[k]
            new = out[k][3:-3]
            bodies.add(new if ":" in new else re.sub("[^0-9]", "", new)[-9:])
            k += 1
        assert len(bodies) == 1, out


def test_neighbours_match_brute_force(spark):
    r = np.random.default_rng(3)
    vectors = {k: r.normal(size=8).astype("float32").tolist() for k in range(300)} | {k: [1.0] * 8 for k in range(300, 340)}
    odd = [(1001, None), (1002, [0.0] * 8), (1003, [float("nan")] + [1.0] * 7), (1004, [None] + [1.0] * 7), (1005, []), (None, [1.0] * 8), (7, vectors[7])]
    df = spark.createDataFrame([(k, v, 1) for k, v in [*vectors.items(), *odd]], "vec_id long, embedding array<float>, rank int").repartition(4)
    found = {(q.query_id, q["rank"]): (q.vec_id, q.score) for q in nearest(df, df.where("vec_id % 50 = 0"), k=5, block=64).collect()}
    ids, m = list(vectors), np.array(list(vectors.values()), float)
    norms = np.sqrt((m * m).sum(1))
    assert len(found) == 5 * 7
    for query in range(0, 340, 50):
        scores = (m * m[query]).sum(1) / (norms * norms[query])
        best = sorted((-s, k) for s, k in zip(scores, ids) if k != query)[:5]
        assert [found[query, place + 1] for place in range(5)] == [(k, -s) for s, k in best]


def test_query_blocks_are_dealt_to_tasks_not_broadcast(spark):
    vectors = spark.createDataFrame([(k, [1.0, float(k)]) for k in range(100)], "vec_id long, embedding array<float>")
    plan = nearest(vectors, vectors.where("vec_id % 50 = 0"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert replace_personal_data(none, "k").count() == 0 and score_documents(none, labels(spark, [])).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest(vectors, vectors).count() == 0
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string"), train(labelled_pages())).count() == 0
