"""Archives, main text and URL verdicts on made-up pages."""

import hashlib
import time

import pytest
from pyspark.sql import functions as F

from starmart.llm import main_text, url_filter, warc

BIG, SMALL = "<p>" + "long page " * 200, "<p>é"
PAGES = [(1, "http://a.org/x y\r\nHost: b", BIG), (2, "http://b.org", BIG), (3, None, BIG), (3, None, BIG), (4, "u", SMALL),
         (5, "u", SMALL), (6, "u", None), (7, "u", ""), (None, "u", "no id"), (8, "u", "z" * 3_000_000)]


def test_archives_give_back_every_page(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    folder = f"file://{tmp_path}/warc"
    manifest = warc.write_archives(pages, folder, shard_bytes=500)
    assert manifest.agg(F.sum("records")).first()[0] == len(PAGES)
    (tmp_path / "warc/pages-999999-0000.warc.gz").write_bytes(b"left over by a lost task")
    rows = warc.read_archives(spark, folder).collect()
    digest = lambda t: hashlib.sha1((t or "").encode()).hexdigest()
    assert sorted((str(r.page_id), r.payload_digest) for r in rows) == sorted((str(i), digest(t)) for i, _, t in PAGES)
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in rows if r.payload_digest == digest(BIG)) == [
        (1, "revisit", 3), (2, "revisit", 3), (3, "response", None), (3, "revisit", 3)]
    assert all(r.payload.decode() == dict((i, t or "") for i, _, t in PAGES)[r.page_id] for r in rows if r.record_type == "response")
    again = f"file://{tmp_path}/again"
    warc.write_archives(pages, again, shard_bytes=500)
    same = lambda d: {p.name: p.read_bytes() for p in (tmp_path / d).glob("pages-0*.warc.gz")}
    assert same("warc") == same("again")


@pytest.fixture(scope="module")
def model():
    return main_text.fit_model(main_text.labelled_pages())


def test_main_text_leaves_out_what_surrounds_the_article(model):
    page = """<html><head><title>T</title><script>var a="<p>no</p>"</script></head><body><header><h1>Site</h1></header>
      <nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice"><p>We use cookies.</p></div>
      <main><article><h1>Title &amp; more</h1><p>First <b>bo</b>ld<br>line&lt;1&gt;<p>Second
      one.<div class="ad"><p>Buy this now</p></div><ul><li>item</li></ul></article></main>
      <aside class="sidebar"><h3>Related</h3><p>Other story</p></aside><section id="comments"><div class="comment"><p>I think so
      too, this was a good read and I will return.</p></div></section><form><label>Mail</label><input></form><footer>&copy; us</footer>"""
    assert model.extract(page) == "Title & more First bold line<1> Second one. item"
    assert model.extract("") == ""


@pytest.mark.parametrize("piece", ["<button>", "<!--", "<!-- x>", "<div>", "<div></p>", "<a \"'>", "<a '\"", "<a ", "<script "])
def test_broken_markup_takes_linear_time(model, piece):
    start = time.monotonic()
    model.extract(piece * (2_000_000 // len(piece)) + ">")
    assert time.monotonic() - start < 60


def test_markup_at_its_edges(model):
    article = "<body><main><article><h1>Title</h1><p>{}</p><p>Second one.</p></article></main></body>"
    assert model.extract(article.format("one &#" + "0" * 5000 + "65; two &#" + "9" * 5000 + ";")) == "Title one A two \ufffd Second one."
    assert model.extract(article.format("a < b, c <!-- x > y --> d")) == "Title a < b, c d Second one."
    assert model.extract(article.format('kept <span title="a > b">text</span>')) == "Title kept text Second one."


def test_main_text_of_odd_rows(spark, model):
    page = "<body><main><article><h1>Hello</h1><p>there,  reader</p></article></main></body>"
    rows = [(1, page, "clash"), (1, page, "clash"), (2, None, "x"), (3, "", "x"), (None, page, None), (4, "<" * 50, "x")]
    pages = spark.createDataFrame(rows, "page_id int, html string, text string")
    found = main_text.extract_main_text(pages, model)
    assert found.columns == pages.columns
    assert sorted((r.page_id or 0, r.text) for r in found.collect()) == [
        (0, "Hello there, reader"), (1, "Hello there, reader"), (1, "Hello there, reader"), (2, ""), (3, ""), (4, "<" * 50)]
    assert main_text.extract_main_text(pages.limit(0), model).count() == 0


def test_held_out_accuracy_of_marginals(model):
    right = total = 0
    for source in main_text.labelled_pages(100, seed=99):
        page = main_text.Page(source)
        for chance, label, length in zip(model.keep(page), page.labels, page.length):
            right, total = right + ((chance >= 0.5) == label) * (length > 0), total + (length > 0)
    assert right > 0.98 * total


def test_marginals_equal_enumeration():
    import itertools
    import math
    parents, fields, pair = [-1, 0, 0, 1, 1], [0.3, -1.0, 0.5, 2.0, -0.2], [[0.5, -1.0], [0.2, 0.9]]
    weight = lambda y: math.exp(sum(f * v for f, v in zip(fields, y)) + sum(pair[y[p]][y[i]] for i, p in enumerate(parents) if i))
    states = {y: weight(y) for y in itertools.product((0, 1), repeat=5)}
    exact = [sum(w for y, w in states.items() if y[i]) / sum(states.values()) for i in range(5)]
    assert main_text.marginals(parents, fields, pair)[0] == pytest.approx(exact)


def test_url_rules_and_learned_templates(spark):
    urls = ["http://WWW.Example.NET/en/1?x", "https://a.net/", "https://x.net", "http://b.example.com/de/9", "http://b.example.com/en/9",
            "http://q.org/fr/", "http://q.org/FR/", None, "no scheme", "http://notnet/", "x://h/a://b/c#d"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert got == {
        0: ("www.example.net", "/en/1", "example.net/en/", "allow"), 1: ("a.net", "/", "net/", "block"),
        2: ("x.net", "", None, "allow"), 3: ("b.example.com", "/de/9", "example.com/de/", "block"),
        4: ("b.example.com", "/en/9", None, "allow"), 5: ("q.org", "/fr/", "org/fr/", "allow"), 6: ("q.org", "/FR/", None, "allow"),
        7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("notnet", "/", None, "allow"), 10: ("h", "/a://b/c", None, "allow")}
    # Spam under /promo/, told by labels on most of its pages, is rejected where no label is known.
    rows = [(i, f"http://shop.org/{'promo' if i % 2 else 'story'}/{i}", None if i > 60 else i % 2) for i in range(100)]
    labelled = spark.createDataFrame(rows, "page_id int, url string, spam int")
    judged = url_filter.judge_urls(labelled, rules=(), label=F.col("spam") == 1).collect()
    assert all((r.verdict == "block") == bool(r.page_id % 2) for r in judged)
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
