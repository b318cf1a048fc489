"""Vector codes, URL verdicts and spelling groups, compared with plain implementations on made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from replisync.llm import spelling
from replisync.llm.codes import decode, encode, nearest, train_codebooks
from replisync.llm.spelling import spelling_variants, words_of
from replisync.llm.urls import judge_urls

VECTORS = "vec_id bigint, embedding array<double>, code string, row int"


def plain_codes(vectors: list[tuple], parts: int, size: int, rounds: int) -> tuple[dict, list]:
    """Codes and errors by comparing every part with every entry."""
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v, *_ in vectors)
    width = len(kept[0][1]) // parts
    split = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in kept}
    books = [[split[i][p] for i, _ in kept[:size]] for p in range(parts)]

    def closest(piece, book):
        return min((sum((a - b) ** 2 for a, b in zip(piece, entry, strict=True)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for pieces in split.values():
                members.setdefault(closest(pieces[p], book)[1], []).append(pieces[p])
            books[p] = [[sum(c) // len(members[e]) for c in zip(*members[e], strict=True)] if e in members else entry for e, entry in enumerate(book)]
    found = {i: [closest(piece, book) for piece, book in zip(pieces, books, strict=True)] for i, pieces in split.items()}
    return {i: ([e for _, e in f], sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("largest", [1.0, 1e7, 1e30])
def test_codes_match_plain_code(spark, largest):
    some = random.Random(3)
    rows = [(i * 8 % 301, [some.choice([some.uniform(-1, 1), 0.25]) * largest for _ in range(12)], "c", 1) for i in range(300)]
    rows += [(1000 + i, rows[i][1], None, None) for i in range(40)]
    odd = [(2000, None, "c", 1), (2001, [None] * 12, "c", 1), (2002, [float("nan")] * 12, None, 1), (2003, [], None, 1), (2004, [1.0] * 8, None, 1), (2005, [float("inf")] * 12, None, 1)]
    table = spark.createDataFrame(rows + odd, VECTORS).repartition(3)
    books = train_codebooks(table, 4, 9, 3)
    found = {r.vec_id: r for r in encode(table, books).collect()}
    want, entries = plain_codes(rows, 4, 9, 3)
    assert [e.tolist() for e in books.entries] == entries
    assert {i: (found[i].code, found[i].error) for i in want} == {i: (code, min(error, 2 ** 63 - 1)) for i, (code, error) in want.items()}
    assert len(found) == 346 and all(found[i].code is None and found[i].error is None for i, *_ in odd)
    assert len(decode(found[0].code, books)) == 12


def test_nearest_entry_of_a_large_codebook():
    some = np.random.default_rng(1)
    x, entries = some.integers(-50, 50, (500, 3)), some.integers(-50, 50, (150, 3))  # more than 64 entries, and many ties
    squared = ((x[:, None] - entries[None]) ** 2).sum(axis=2)
    entry, least = nearest(x, entries)
    assert (entry == squared.argmin(axis=1)).all() and (least == squared.min(axis=1)).all()


def test_codes_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(5, [1.0, 2.0]), (3, [0.0, 0.5])], "vec_id int, embedding array<float>")
    books = train_codebooks(table, 2, 16, 2)
    assert {r.vec_id: (r.code, r.error) for r in encode(table, books).collect()} == {3: ([0, 0], 0), 5: ([1, 1], 0)}
    assert train_codebooks(table.where("false")) is None
    assert encode(table, None).where("code is null").count() == 2


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("per_scan", [1 << 19, 2])
def test_spellings_match_plain_code(spark, monkeypatch, per_scan):
    monkeypatch.setattr(spelling, "BLOCKS_PER_SCAN", per_scan)
    some = random.Random(5)
    words = {"".join(some.choices("abé😀", k=some.choice([4, 5, 5, 6, 7]))): some.choice([2, 3, 3, 4, 6, 12, 25]) for _ in range(700)}
    long = "xy" * 60
    words |= {long: 40, long[1:]: 20, long + "q": 9, "q" + long[1:]: 4}
    rows = [(w,) for w, n in words.items() for _ in range(n)] + [(None,), ("",)]
    kept = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    want, forms = {}, {}
    for w, n in kept.items():
        others = [(-m, v) for v, m in kept.items() if abs(len(v) - len(w)) < 2 and near(v, w)]
        best = min(others, default=(0, None))
        forms[w] = best[1] if others and -best[0] >= 2 * n else None
        want[w] = (n, len(others), forms[w], -best[0] if forms[w] else None)
    found = {r.word: r for r in spelling_variants(spark.createDataFrame(rows, "word string").repartition(4)).collect()}
    assert {w: (r.n, r.n_near, r.form, r.form_n) for w, r in found.items()} == want
    for w, r in found.items():
        root = w
        while forms[root]:
            root = forms[root]
        assert r.root == root
    assert max(n for _, n, *_ in want.values()) > 5


def test_words(spark):
    texts = [("Éa É1b, ÀZ\nfoo--Bar×",), (None,), ("",), ("12",)]
    found = [r[0] for r in spark.createDataFrame(texts, "text string").select(words_of(F.col("text"))).collect()]
    assert found == [["Éa", "É", "b", "Àz", "foo", "bar×"], None, [], []]
    assert spelling_variants(spark.createDataFrame(texts, "word string").where("false")).count() == 0


RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_rules_for_urls(spark):
    urls = {"http://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/"), "https://example.net/en": ("example.net", "/en", "net/"),
            "http://notexample.com/de/1": ("notexample.com", "/de/1", None), "ftp://x.example.com/de/a://b.net/": ("x.example.com", "/de/a://b.net/", "example.com/de/"),
            "http://some.org/fr/": ("some.org", "/fr/", "org/fr/"), "http://some.net?a=/": ("some.net", "", None), "some.net/en/": ("", "", None), "x\n://y.net/\n": ("y.net", "/\n", "net/"),
            "": ("", "", None), None: ("", "", None)}
    table = spark.createDataFrame([(u, "mine", 1) for u in [*urls, *urls]], "url string, host string, row int")
    found = judge_urls(table, RULES).collect()
    assert len(found) == 2 * len(urls)
    for r in found:
        assert (r.host, r.path, r.rule) == urls[r.url] and r.row == 1
        assert r.verdict == RULES[r.rule] if r.rule else r.verdict in ("allow", "block")
    assert judge_urls(table.where("false"), RULES).count() == 0


def test_urls_without_a_rule_are_judged_by_their_characters(spark):
    some = random.Random(8)  # URLs made up for the test: readable paths, and paths of random letters and digits

    def url(host: str, good: bool) -> str:
        words = ["garden", "history", "music", "travel", "science", "letters"]
        return f"http://{host}/" + ("-".join(some.choices(words, k=4)) if good else "".join(some.choices("bcdfgxqz0123456789", k=24)))

    rows = [(url("good.test", True), None) for _ in range(400)] + [(url("bad.test", False), None) for _ in range(400)]
    rows += [(url("other.test", i % 2 == 0), "allow" if i % 2 == 0 else "block") for i in range(400)] + [("http://other.test/" + "garden-music-" * 20_000, "allow")]
    found = judge_urls(spark.createDataFrame(rows, "url string, want string"), {"good.test/": "allow", "bad.test/": "block"})
    right = Counter(r.verdict == r.want for r in found.where("want is not null").collect())
    assert right[False] <= 4
    assert found.where("want is null and score is not null").count() == 0
