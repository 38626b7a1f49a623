"""Labelled pages for training the page extractor.

Each layout marks its parts: ``data-label="text"`` is the article, ``"other"`` is
everything around it; a part's children share its label unless marked themselves.
``{p}`` stands for a paragraph, ``{s}`` for a short phrase and ``{links}`` for a list of links.
"""

from __future__ import annotations

LAYOUTS = (
    """<html><body><nav data-label="other"><ul>{links}</ul></nav><div class="ad" data-label="other">{s}</div>
    <article data-label="text"><h1>{s}</h1><p>{p}</p><p>{p}</p><p>{s}</p><p>{p}</p></article>
    <footer data-label="other">&copy; {s}</footer></body></html>""",
    """<html><body><header data-label="other"><a href="/">{s}</a><ul>{links}</ul></header>
    <div class="cookie-notice" data-label="other"><p>{p}</p><button>ok</button></div>
    <main data-label="text"><h1>{s}</h1><p>{p}</p><ul><li>{s}</li><li>{s}</li></ul><p>{p}</p>
    <aside data-label="other"><h3>{s}</h3><ul>{links}</ul></aside><p>{p}</p></main>
    <section id="comments" data-label="other"><h2>{s}</h2><div class="comment"><p>{p}</p></div><div class="comment"><p>{s}</p></div></section>
    <footer data-label="other"><ul>{links}</ul><p>{s}</p></footer></body></html>""",
    """<html><body><div id="top" data-label="other"><div class="menu">{links}</div></div>
    <div id="wrap"><div class="post-content" data-label="text"><h2>{s}</h2><p>{p}</p><blockquote><p>{p}</p></blockquote><pre>{s}</pre><p>{p}</p></div>
    <div class="sidebar" data-label="other"><h4>{s}</h4><ul>{links}</ul><p>{s}</p></div></div>
    <div class="related" data-label="other"><h3>{s}</h3><ul>{links}</ul></div>
    <div class="footer" data-label="other">{s}</div></body></html>""",
    """<html><body><div class="c1" data-label="other"><ul>{links}</ul></div>
    <div class="c2" data-label="text"><h1>{s}</h1><div>{p}</div><div>{p}</div><div>{p}</div></div>
    <div class="c3" data-label="other"><form action="/join"><p>{s}</p><input name="mail"></form></div>
    <div class="c4" data-label="other"><p>{s}</p><ul>{links}</ul></div></body></html>""",
    """<html><body><table><tr><td data-label="other">{links}</td><td data-label="text"><h1>{s}</h1><p>{p}</p><p>{p}</p>
    <table><tr><th>{s}</th><td>{s}</td></tr></table><p>{p}</p></td></tr></table>
    <div class="newsletter" data-label="other"><p>{p}</p></div><div class="share" data-label="other">{links}</div>
    <p class="legal" data-label="other">{s}</p></body></html>""",
    """<html><body><div role="banner" data-label="other"><p>{s}</p></div><div role="navigation" data-label="other"><ul>{links}</ul></div>
    <div role="main"><div class="breadcrumb" data-label="other">{links}</div><div class="entry" data-label="text"><h1>{s}</h1><p>{s}</p><p>{p}</p><h2>{s}</h2><p>{p}</p></div>
    <div class="promo" data-label="other"><p>{p}</p><p><a href="/buy">{s}</a></p></div></div>
    <div class="disqus" data-label="other"><p>{p}</p><p>{p}</p></div></body></html>""",
    """<html><body><p data-label="text">{p}</p><p data-label="text">{p}</p><p data-label="text">{s}</p></body></html>""",
)

PHRASE = "A few plain words here."
SENTENCE = "The boat left the harbour at noon, and the crew spoke of the weather for a while. "


def labelled_pages() -> list[str]:
    """Every layout with short, middling and long paragraphs."""
    links = "".join(f'<li><a href="/{k}">{w}</a></li>' for k, w in enumerate(("Home", "World news", "Sport", "About us", "Contact")))
    return [layout.replace("{links}", links).replace("{s}", PHRASE[:n * 8]).replace("{p}", SENTENCE * n)
            for layout in LAYOUTS for n in (1, 3, 8)]
