"""Web pages, vectors and the toxicity network, on small made-up input."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa
import pytest

from replisync.llm.components import connected_components
from replisync.llm.html import extract_articles, main_text
from replisync.llm.toxicity import Network, fit, read, score_toxicity, train
from replisync.llm.vectors import near_vectors


def test_articles(spark):
    page = ('<html><body class="has-sidebar"><div class="menu"><a href="/a>b">Home</a></div><div class="post-{n}"><h1>Title &amp; {n}</h1><p>First<b>ly</b>,\n a &lt;b&gt;'
            '<p>second &#233;<br>line</p><script>var x = "<p>no</p>";</script><aside>related</aside></div><div class="comments"><p>me too</p></div>'
            '<footer>&copy; all</footer></body></html>')
    rows = [(i, f"http://h.example/{i}", page.format(n=i)) for i in range(3)]
    rows += [(3, "http://h.example/3", "<div class=other><p>own <!-- <p>x --> layout</div>"), (4, None, None), (5, "::", ""), (6, "http://h.example/6", "a < b"), rows[0]]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = {r.page_id: r.text for r in extract_articles(pages).collect()}
    article = "Title & {n}\nFirstly, a <b>\nsecond é line"
    assert found == {**{i: article.format(n=i) for i in range(3)}, 3: "own layout", 4: "", 5: "", 6: "a < b"}
    assert extract_articles(pages).count() == 8 and extract_articles(pages.where("false")).count() == 0


ARTICLE = "<h1>Title</h1><p>First paragraph of some length.</p><p>Second paragraph of some length.</p>"
ARTICLE_TEXT = "Title\nFirst paragraph of some length.\nSecond paragraph of some length."


@pytest.mark.parametrize("page", [
    '<body><div class="content has-sidebar">{}<div class="sidebar"><p>Popular</p></div></div><div class="footer"><p>All rights</p></div></body>',
    '<body><form id="aspnetForm"><div class="nav"><a href="/">Home</a></div><div class="with-nav"><div>{}</div></div></form></body>',
    "<html><head><title>x</title><meta name=a><body><div>{}</div></body></html>",
    '<body><div class="post">{}</div><div class="comments">' + "<p>A long comment that says little.</p>" * 9 + "</div></body>",
    '<body><div class="post comments-open">{}<div class="comments">' + "<p>A long comment that says little.</p>" * 9 + "</div></div></body>",
    '<body><div>{}<form><p>Your name and address</p></form><span class="ad">Buy</span></div></body>',
], ids=["layout word", "form around the page", "open head", "long comments", "long comments inside", "small form"])
def test_what_surrounds_an_article(page):
    assert main_text(page.format(ARTICLE), None) == ARTICLE_TEXT


@pytest.mark.parametrize(("inside", "text"), [
    ('<pre>x = 1 <span class="token comment"># one</span></pre>', "x = 1 # one"),
    ('<p class="social-policy">On housing.</p>', "On housing."),
    ('<div class="share-price"><p>It rose.</p></div>', "It rose."),
    ('<table class="menu"><tr><td>Soup</td></tr></table>', "Soup"),
    ('<div class="share-buttons">Send</div><ul class="comment-list"><li>Me too</li></ul><p class="ad">Buy</p><p>End.</p>', "End."),
], ids=["code", "paragraph", "box", "table", "what does not belong"])
def test_class_names_inside_an_article(inside, text):
    assert main_text(f"<body><article>{ARTICLE}{inside}</article></body>", None) == f"{ARTICLE_TEXT}\n{text}"


def test_headline_in_the_header_of_an_article():
    page = "<body><header><h1>Site</h1></header><article><header><nav><h1>Menu</h1></nav><h1>Title</h1><p>By someone</p></header>{}</article></body>"
    assert main_text(page.format(ARTICLE.partition("</h1>")[2]), None) == ARTICLE_TEXT


@pytest.mark.parametrize(("damage", "text"), [
    ("<a " * 200_000, ""), ("<!" * 200_000, ""), ("<script " * 100_000, ""), ("<a b='" * 100_001, ""), ('<i class="' * 50_000, ""),
    ("<div>" * 100_000 + "deep", "\ndeep"), ('<div class="nav">' * 50_000 + "x", ""), ("<b><div>" + "<i>" * 50_000 + "</b>" * 50_000, ""),
    ("<div><h1>a</h1>" * 20_000, None),
], ids=["open tags", "open declarations", "open scripts", "open quotes", "paired quotes", "deep", "deep menus", "stray ends", "deep headlines"])
def test_damaged_pages_take_time_in_proportion(damage, text):
    started = time.process_time()
    found = main_text(f"<body><article>{ARTICLE}{damage}", None)
    assert time.process_time() - started < 10
    assert text is None or found == ARTICLE_TEXT + text


@pytest.mark.parametrize("page", [
    '<body><div class="logo">Site</div><div class="post"><h1>Title</h1><p>lead</p><div class="entry-content">{}</div></div><div>All rights</div></body>',
    "<body><main><h1>Title</h1><p>lead</p><article>{}</article></main><div><p>About this site</p></div></body>",
    '<body><div>Site</div><h1>Title</h1><p>lead</p><div class="text">{}</div><div><p>About this site</p></div></body>',
    '<body><div class="post"><div class="top"><h1>Title</h1><p>lead</p></div><div class="text">{}</div></div><div><a href="/">Home</a></div></body>',
], ids=["inner container", "headline above article", "page without a container of its own", "headline in a box"])
def test_headline_and_lead_beside_the_text(spark, page):
    body = [f"Paragraph {i} of the article, which is much longer than its lead." for i in range(12)]
    html = page.format("".join(f"<p>{p}</p>" for p in body))
    pages = spark.createDataFrame([(i, f"http://h.example/{i}", html) for i in range(2)], "page_id int, url string, html string")
    assert {r.text for r in extract_articles(pages).collect()} == {"\n".join(["Title", "lead", *body])}


def test_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("replisync.llm.vectors.TILE", 40)
    random = np.random.default_rng(1)
    x = random.standard_normal((150, 12)).round(2)
    x[50:90] = x[0] + random.standard_normal((40, 12)) * 0.2  # a cluster
    x[100:110] = x[5]
    rows = [(i, v.tolist(), "l") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None, *[1.0] * 11], [float("inf"), *[1.0] * 11], [1.0, 2.0], [2.0, 4.0], [1e300] * 12]
    rows += [(200 + i, v, None) for i, v in enumerate(odd)] + [rows[0], (None, x[0].tolist(), None)]
    vectors = spark.createDataFrame(rows, "vec_id int, embedding array<double>, n_links string")
    group, links = list(range(len(rows))), [0] * len(rows)
    good = [v is not None and len(v) > 0 and None not in v and bool(np.isfinite(v).all()) and any(v) for _, v, _ in rows]
    unit = [np.array(v) / max(v) / np.linalg.norm(np.array(v) / max(v)) * np.sign(max(v)) if g else None for (_, v, _), g in zip(rows, good, strict=True)]
    for i in range(len(rows)):
        for j in range(i):
            if good[i] and good[j] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.9:
                links[i], links[j] = links[i] + 1, links[j] + 1
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    want = sorted((str(r[0]), n, first[g]) for r, n, g in zip(rows, links, group, strict=True))
    assert sorted((str(r.vec_id), r.n_links, r.component_id) for r in near_vectors(vectors).collect()) == want
    assert near_vectors(vectors.where("false")).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(60) if i % 20 != 19] + [(100, 50), (50, 50), (7, 7), (200, 201)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert found == {**{i: i // 20 * 20 for i in range(60)}, 100: 40, 200: 200, 201: 200}


def labelled(n: int) -> list[tuple[int, str, int]]:
    """Texts made up for the test; those with a word that begins with "vex" are labelled."""
    random = np.random.default_rng(2)
    syllables = ["ba", "do", "ki", "lu", "me", "no", "ra", "su"]
    rows = []
    for i in range(n):
        words = ["".join(random.choice(syllables, random.integers(1, 5))) for _ in range(random.integers(5, 150))]
        if i % 3 == 0:
            words[random.integers(len(words))] = "vex" + "".join(random.choice(syllables, 3))
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def test_toxicity_on_texts_held_out(spark):
    rows = labelled(1500)
    table = spark.createDataFrame(rows, "doc_id int, text string, label int")
    network = fit(table, table.where("doc_id >= 300"))
    odd = spark.createDataFrame([(-1, None, None), (-2, "", None), (-3, "!?", None)], table.schema)
    scored = {r.doc_id: r.score for r in score_toxicity(table.where("doc_id < 300").unionByName(odd), network).collect()}
    assert sum((scored[i] >= 0.5) == bool(label) for i, _, label in rows[:300]) >= 270
    assert all(0 <= s <= 1 for s in scored.values()) and len({scored[i] for i in (-1, -2, -3)}) == 1
    assert fit(table, table.where("false")).score(pa.array(["x"]))[0] < 0.5


def test_gradients():
    reading = read(pa.array([text for _, text, _ in labelled(6)]))
    network, label = Network(), np.array([1, 0] * 3)[reading.row]
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}

    def loss() -> float:
        out = network.outputs(reading, reading.windows)
        return float(np.mean(np.log1p(np.exp(-np.where(label == 1, out, -out)))))

    found = network.gradients(reading, reading.windows, label)
    for name, weight in network.weights.items():
        at = np.unravel_index(np.abs(found[name]).argmax(), weight.shape)
        weight[at] += 1e-3
        up = loss()
        weight[at] -= 2e-3
        slope = (up - loss()) / 2e-3
        weight[at] += 1e-3
        assert abs(slope - found[name][at]) <= 0.02 * abs(slope) + 1e-4, name


def test_training_can_be_repeated():
    rows = labelled(60)
    texts, labels = pa.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    assert np.array_equal(train(texts, labels, 0.3, 2).score(texts), train(texts, labels, 0.3, 2).score(texts))
