"""Ranked search and spelling variants against brute force. All texts here are made up for the tests."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np

from linkrank.llm import ranked_search, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def ranking(docs, items, top):
    """Every document scored for every item, best first."""
    counts = [(i, terms(t)) for i, t in docs]
    n = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    holders = Counter(w for _, c in counts for w in c)
    for item, text in items:
        scores = []
        for doc, c in counts:
            damp = 25 + 75 * sum(c.values()) * n // max(total, 1)
            score = sum(
                k * math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * damp))
                for w, k in terms(text).items()
            )
            if score:
                scores.append((-score, doc))
        for place, (score, doc) in enumerate(sorted(scores)[:top], 1):
            yield item, place, doc, -score


def test_search_equals_scoring_everything(spark, monkeypatch):
    rng = np.random.default_rng(3)
    words = [f"Wort{i}é" for i in range(300)] + ["THE", "the", "a1", "x_y"]
    draw = lambda n: " ".join(rng.choice(words, n, p=np.r_[np.full(300, 0.8 / 300), np.full(4, 0.05)]))
    docs = [(i, draw(int(n))) for i, n in enumerate(rng.integers(1, 300, 150))]
    docs += [(500, None), (501, ""), (502, "--"), (503, docs[7][1]), (504, docs[7][1]), (505, draw(20_000)), (-6, docs[7][1])]
    items = [("a", docs[7][1]), ("b", draw(5)), ("c", "the the the Wort1é"), ("d", None), ("e", "unseen"), ("f", "THE")]
    table = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, score string").repartition(3)
    queries = spark.createDataFrame(items + items[:1], "item_id string, text string")
    want = set(ranking(docs, items, 4))
    assert {tuple(r) for r in ranked_search.search(table, queries, 4).collect()} == want
    # One query at a time gives the same.
    monkeypatch.setattr(ranked_search, "BLOCK_QUERY_CHARS", 1)
    assert {tuple(r) for r in ranked_search.search(table, queries, 4).collect()} == want
    assert ranked_search.search(table.limit(0), queries).count() == 0
    assert ranked_search.search(table, queries.limit(0)).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b))) if len(b) == len(a) + 1 else False


def test_near_words_equal_comparing_all_pairs(monkeypatch):
    rng = np.random.default_rng(8)
    words = sorted({"".join(rng.choice(list("abéz"), int(n))) for n in rng.integers(7, 11, 900)})
    half = words[::2]
    for a, b in ((words, words), (half, words[1::2]), (half, []), (["abababa"], ["a" * 7, "abababab"])):
        got = sorted((a[i], b[j]) for i, j in spelling.near_pairs(a, b))
        assert got == sorted((x, y) for x in a for y in b if one_edit(x, y))


def test_variants_find_their_usual_spelling(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL_WORDS", 8)  # splits the words into many cells
    rng = np.random.default_rng(9)
    counts = {"".join(rng.choice(list("ab"), int(n))): int(10 ** rng.uniform(0.5, 4)) for n in rng.integers(7, 10, 250)}
    counts |= {"straßen": 500, "strassen": 20, "strasen": 2, "xstraßen": 50, "éclairs": 7, "eclairs": 70}
    got = {r.word: r for r in spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * counts[w]:
            form[w] = best
    assert got.keys() == counts.keys() and len(form) > 20
    for w, r in got.items():
        root = w
        while root in form:
            root = form[root]
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (counts[w], len(near[w]), form.get(w), counts.get(form.get(w)), root)
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_slips_and_vocabulary(spark):
    docs = [(i, "Großen Straßen×weit, NAÏVE naïve naïve don't 12") for i in range(60)] + [(90, None), (91, "")]
    want = Counter()
    for i, text in docs:
        for word in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            mark = zlib.crc32(f"{i}:{word}".encode())
            if mark % 31 == 0:
                word = word[: mark % len(word)] + word[mark % len(word) + 1 :]
            want[word] += 1
    words = spelling.words_with_slips(spark.createDataFrame(docs, "doc_id long, text string"))
    assert Counter(r.word for r in words.collect()) == want
    assert dict(spelling.vocabulary(words).collect()) == {w: n for w, n in want.items() if len(w) >= 7 and n >= 2}
