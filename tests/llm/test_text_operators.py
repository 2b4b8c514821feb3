"""Operators on texts against brute-force versions. All texts here are made up for the tests."""

from __future__ import annotations

import itertools
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
import linkrank.llm.near_duplicates as near_duplicates_module
from linkrank.llm import bpe, decontaminate, licenses, pages, pii, quality, shards, token_files
from linkrank.llm.near_duplicates import Bands, near_duplicates, signatures
from linkrank.llm.repeats import remove_repeats

SENTENCE = "the quick brown fox jumps over the lazy dog while nine calm birds watch from an old red barn near a river"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(500)]
    base = [" ".join(rng.choice(words, 120)) for _ in range(6)]
    near = [b.replace(" ", "  ", 1) + " tail" for b in base[:3]]
    return [None, "", "x", *base, *near, base[0], base[0], "ab" * 300, SENTENCE + " " + base[4], SENTENCE * 12]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, shard string")


def test_quality_counts_and_ablation(docs, texts):
    judged = docs.select("doc_id", quality.ledger(F.col("text")).alias("q")).select("doc_id", "q.*")
    for r in judged.collect():
        words = (texts[r.doc_id] or "").split()
        seen = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (r.measured.n_words, r.measured.n_repeat_words) == (len(words), len(covered))
    report = {r.rule: r for r in quality.ablation(judged, quality.POLICIES["basic"]).collect()}
    assert report["few_words"].fails == judged.where("measured.n_words < 50").count()
    assert quality.ablation(judged.limit(0), quality.POLICIES["basic"]).first().fails == 0


def test_near_duplicates_share_a_component(docs, texts):
    found = {r.doc_id: r for r in near_duplicates(docs, shingle=3, percent=90).collect()}
    sets = [set(zip(w, w[1:], w[2:])) or ({tuple(w)} - {()}) for w in ((t or "").split() for t in texts)]
    top = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 90 * len(x | y):
                    top[a] = top[b] = min(top[a], top[b])
    assert [found[i].component_id for i in range(len(texts))] == top
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_nul_is_part_of_a_word_and_large_groups_hold_together(spark):
    rng = np.random.default_rng(12)
    base = [f"w{i}" for i in rng.integers(0, 5000, 200)]
    texts = ["a\0b c d", "a b c d"]
    for i in range(150):  # every text differs from its neighbours in one word, from far ones in many
        base[i] = f"new{i}"
        texts += [" ".join(base)] * (1 + i % 3)
    texts += [" ".join(f"x{i}" for i in rng.integers(0, 5000, 200)), "a\0b c d"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in near_duplicates(rows, shingle=3, percent=90).collect()}
    assert [found[i].n_shingles for i in (0, 1)] == [1, 2]
    last = len(texts) - 1
    assert [found[i].component_id for i in range(len(texts))] == [0, 1, *[2] * (last - 3), last - 1, 0]


def test_near_copies_on_both_sides_of_the_threshold(spark, monkeypatch):
    """Many pairs may be similar by their sketches, but a group gives less than a link a text."""
    rng, made = np.random.default_rng(21), []
    texts = []
    for group in range(3):
        base = [f"g{group}w{i}" for i in range(240)]
        for _ in range(40):
            words = list(base)
            for i in rng.choice(240, rng.integers(3, 9), replace=False):
                words[i] = f"new{rng.integers(0, 10**9)}"
            texts.append(" ".join(words))
    neighbours = near_duplicates_module._neighbours

    def counted(cells, percent):
        links = neighbours(cells.coalesce(1).sortWithinPartitions("key", "low", "high"), percent).persist()
        made.append(links.count())
        return links

    monkeypatch.setattr(near_duplicates_module, "_neighbours", counted)
    monkeypatch.setattr(near_duplicates_module, "_BLOCK", 16)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(rows).collect()}
    sets = [set(zip(*(w[i:] for i in range(5)))) for w in map(str.split, texts)]
    top = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and top[a] != top[b]:
            low, high = sorted((top[a], top[b]))
            top = [low if t == high else t for t in top]
    assert found == dict(enumerate(top))
    assert 0 < made[0] < len(texts)


def test_texts_without_words_do_not_part_near_duplicates(docs, texts):
    alone = {r.doc_id: r.component_id for r in near_duplicates(docs.where("length(text) > 1"), shingle=3, percent=90).collect()}
    # In one batch with empty texts, whose sets have no name.
    together = {r.doc_id: r.component_id for r in near_duplicates(docs.coalesce(1), shingle=3, percent=90).collect()}
    assert together == alone | {i: i for i, t in enumerate(texts) if len(t or "") < 2}
    assert together[9] == together[12] == 3


def test_unlike_sets_share_few_signatures():
    rng, bands = np.random.default_rng(7), Bands(80)
    for size in (300, 900, 2900):
        sets = [rng.integers(0, 2**63, size).astype(np.uint64) for _ in range(60)]
        every = np.concatenate([np.unique(signatures(s, bands)) for s in sets])
        _, counts = np.unique(every, return_counts=True)
        assert (counts * (counts - 1) // 2).sum() < 60


def test_like_sets_share_a_signature():
    rng, bands = np.random.default_rng(8), Bands(80)
    for size in (*range(1, 60), 300, 900, 2900):
        for _ in range(10):
            a = rng.integers(0, 2**63, size).astype(np.uint64)
            cut = rng.integers(0, size // 9 + 1)
            b = np.concatenate([a[cut:], rng.integers(0, 2**63, rng.integers(0, size // 9 + 1)).astype(np.uint64)])
            both = size - cut
            if 100 * both >= 80 * (size + len(b) - both):
                assert np.intersect1d(signatures(a, bands), signatures(b, bands)).size


def test_benchmark_items_are_found_with_edits(spark):
    edited = SENTENCE.replace("lazy", "sleepy").replace("old ", "")
    docs = spark.createDataFrame([(1, "a b c " + SENTENCE), (2, "d e " + edited + " f"), (3, "nothing to see"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, SENTENCE), (8, None)], "item_id long, text string")
    hits = docs.select("doc_id", F.inline(decontaminate.matches(F.col("text"), items))).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in hits} == {(1, 7, 0), (2, 7, 2)}


@pytest.mark.parametrize("size", [7, 16, 59, 300])
@pytest.mark.parametrize("where", ["start", "middle", "end", "spread"])
def test_items_are_found_wherever_their_edits_lie(size, where):
    rng, most = np.random.default_rng(size), int(0.15 * size)
    items = {i: [f"w{w}" for w in rng.integers(0, 5000, size)] for i in range(40)}
    edited = {"start": range(most), "middle": range(size // 2, size // 2 + most), "end": range(size - most, size)}
    texts = []
    for words in items.values():
        at = edited.get(where) or rng.choice(size, most, replace=False).tolist()
        kinds = rng.integers(0, 3, size)
        copy = [[["new"], [], [w, "new"]][kinds[i]] if i in at else [w] for i, w in enumerate(words)]
        texts.append(" ".join(["before"] * 30 + sum(copy, []) + ["after"] * 30))
    found = decontaminate.Finder([(i, " ".join(words)) for i, words in items.items()], 0.15).find(texts)
    assert [[m[0] for m in f] for f in found] == [[i] for i in items]
    assert all(m[1] <= most for f in found for m in f)


def test_personal_data_is_found_and_redacted(spark):
    text = 'mail bo.b@mail.example.com or +1 (555) 555-0100, from 10.0.0.1 not 10.0.0.256; token = "0123456789abcdef0123456789abcdef"'
    docs = spark.createDataFrame([(text,), (None,)], "text string")
    spans = pii.find_spans(F.col("text"), pii.train_secret_model(docs))
    first, second = (r.t for r in docs.select(pii.redact(F.col("text"), spans).alias("t")).collect())
    assert first == 'mail [email] or [phone], from [ip] not 10.0.0.256; token = "[secret]"'
    assert second == ""


def test_license_notices_are_found(spark):
    docs = spark.createDataFrame([(1, "A story.\nReleased under the MIT License.\nThe end."), (2, "No notice at all here."), (3, None)], "doc_id long, text string")
    assert [(r.doc_id, r.kind, r.at, r.license) for r in licenses.scan(docs, licenses.template_table(spark)).collect()] == [(1, "line", 1, "MIT")]


def test_similar_licenses_are_told_apart(spark):
    header = (
        "# This library is free software; you can redistribute it and/or\n# modify it under the terms of the GNU {0}\n"
        "# as published by the Free Software Foundation; either\n# version {1} of the License, or (at your option) any later version.\n"
    )
    more = (
        "#\n# This library is distributed in the hope that it will be useful,\n# but WITHOUT ANY WARRANTY; without even the implied "
        "warranty of\n# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU\n# {0} for more details.\n#\n"
        "# You should have received a copy of the GNU {0}\n# along with this library; if not, write to the Free Software\n"
        "# Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA\n"
    )
    gnu = {
        "GPL-2.0": ("General Public License", "2"),
        "GPL-3.0": ("General Public License", "3"),
        "LGPL-2.1": ("Lesser General Public License", "2.1"),
        "LGPL-3.0": ("Lesser General Public License", "3"),
        "AGPL-3.0": ("Affero General Public License", "3"),
    }
    bsd = (
        "Copyright (c) 2001, Some Body\n\nRedistribution and use in source and binary forms, with or without\nmodification, are "
        "permitted provided that the following conditions are met:\n\n* Redistributions of source code must retain the above "
        "copyright notice, this\n  list of conditions and the following disclaimer.\n\n* Redistributions in binary form must "
        "reproduce the above copyright notice,\n  this list of conditions and the following disclaimer in the documentation\n"
        "  and/or other materials provided with the distribution.\n"
    )
    names = "\n* Neither the name of Some Body nor the names of its\n  contributors may be used to endorse or promote products derived from\n  this software without specific prior written permission.\n"
    isc = (
        "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided "
        "that the above\ncopyright notice and this permission notice appear in all copies."
    )
    cases = [(k, text.format(*v)) for k, v in gnu.items() for text in (header, header + more)]
    cases += [("BSD-2-Clause", bsd), ("BSD-3-Clause", bsd + names), ("ISC", isc)]
    cases += [("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    found = licenses.scan(docs, licenses.template_table(spark)).where("kind = 'text'").collect()
    assert {r.doc_id: r.license for r in found} == {i: name for i, (name, _) in enumerate(cases)}


@pytest.mark.parametrize("crowd", [4096, 1])
def test_repeated_passages_go(docs, texts, crowd):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for r in remove_repeats(docs, crowd=crowd).collect():
        d, gone = data[r.doc_id], set()
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone |= set(range(i, i + 200))
        assert bytes(r.kept) == bytes(b for i, b in enumerate(d) if i not in gone)


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = spark.range(5000).selectExpr("id AS doc_id", "id % 7 + 1 AS size", "'old' AS shard")
    dealt = shards.deal(rows, F.col("size"), shards=4, piece_size=1000).toPandas()
    sizes = dealt.groupby("shard")["size"].sum()
    assert len(dealt) == 5000 and sizes.max() - sizes.min() <= 30
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in dealt.groupby("shard"))


def test_main_text_leaves_out_boilerplate():
    page = (
        "<title>T</title><nav><a href=x>Home</a></nav><article><h1>Head</h1><p>One &amp; two<p>Three</article>"
        "<aside>More</aside><div class='comments'><p>I like this page very much indeed</p></div><footer>(c)</footer>"
    )
    assert pages.main_text(page) == "Head\nOne & two\nThree"
    assert pages.main_text(None) == pages.main_text("") == ""


@pytest.mark.parametrize(
    "before, after",
    [
        ('<body class="single-post has-sidebar"><p>', ""),
        ('<body class="header-fixed"><article><p>', "</article>"),
        ('<div class="content-with-sidebar"><p>', "</div>"),
        ('<div id="content-sidebar-wrap"><main><p>', '</main><div class="sidebar"><p>More</p></div></div>'),
        ('<div class="widget"><div class="widget"><article class="post tag-social"><p>', "</article></div></div>"),
        ("<article><p>", '</article><div class="related"><article><p>Another text to read</p></article></div>'),
    ],
)
def test_wrappers_named_after_a_part_keep_the_main_text(before, after):
    text = " ".join([SENTENCE] * 3)
    assert pages.main_text(before + text + after) == text


@pytest.mark.parametrize(
    "page",
    [
        "<body><p>We closed the shop today.</p></body>",
        "<p>We closed the shop today.</p>",
        "<nav><a href=x>Home</a></nav><p>We closed the shop today.</p><footer>(c) Some Body</footer>",
        '<main><h2>Shares</h2><p class="share-price">We closed the shop today.</p></main>',
        '<article><section class="comments-on-the-budget">We closed the shop today.</section><div class="comments-area">First!</div></article>',
    ],
)
def test_short_texts_stay(page):
    assert pages.main_text(page).removeprefix("Shares\n") == "We closed the shop today."


def test_the_cut_is_the_cheapest_labelling():
    rng = np.random.default_rng(3)
    for _ in range(200):
        n = int(rng.integers(1, 8))
        scores = rng.integers(-6, 7, n).astype(float).tolist()
        edges = [(a, b, float(rng.integers(1, 5))) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(kept):
            wrong = sum(abs(s) for s, k in zip(scores, kept) if k != (s > 0))
            return wrong + sum(c for a, b, c in edges if kept[a] != kept[b])

        assert cost(pages.minimum_cut(scores, edges)) == min(map(cost, itertools.product([False, True], repeat=n)))


def test_items_with_one_id_are_all_found_and_single_words_are_not(spark):
    docs = spark.createDataFrame([(1, "yes " + SENTENCE), (2, "yes"), (3, "x " + SENTENCE[::-1])], "doc_id long, text string")
    items = spark.createDataFrame([(7, SENTENCE), (7, SENTENCE[::-1]), (8, "yes")], "item_id long, text string")
    hits = docs.select("doc_id", F.inline(decontaminate.matches(F.col("text"), items))).collect()
    assert [(r.doc_id, r.item_id) for r in hits] == [(1, 7), (3, 7)]


def test_an_article_keeps_its_heading():
    page = '<header class="header"><p>Site</p></header><article><header class="entry-header"><h1>Head</h1></header><p>One two</p></article>'
    assert pages.main_text(page) == "Head\nOne two"


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>T</title><body><p>One two</p></body></html>",
        "<head><title>T</title><meta charset=utf-8><p>One two</p>",
        "<head><title>T<body class=a><p>One two</p>",
        "<head><noscript><p>Hidden</p></noscript><style>b {}</style><article>One two",
        "<head><title>T</title>\n<script>1</script>One two",
    ],
)
def test_a_head_may_lack_its_end_tag(page):
    assert pages.main_text(page.replace("One two", "One two " * 20)) == ("One two " * 20).strip()


def test_bpe_chunks_give_the_ids_of_the_whole_text(docs, texts):
    ranks = bpe.default_ranks()
    encode = bpe._encoding(ranks).encode_ordinary
    rows = bpe.encode(docs, ranks, chunk=100, overlap=30).withColumn("back", bpe.decode_ids(F.col("ids"), ranks)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == encode(text)
        assert bytes(r.back).decode() == text


def test_token_files_round_trip(spark, docs, texts, workdir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write(docs, f"file://{workdir}/tokens", path, end_id=2)
    rows = sorted(token_files.read(spark, f"file://{workdir}/tokens").collect())
    start = 0
    encode = bpe._encoding(bpe.default_ranks()).encode_ordinary
    for r, text in zip(rows, texts, strict=True):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, ids) == (start, [*encode(text or ""), 2])
        start += len(ids)
    assert [r.doc_id for r in token_files.read(spark, f"file://{workdir}/tokens", wanted=[4, 9]).collect()] == [4, 9]


def test_added_tokens_have_their_own_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, encode = Tokenizer.from_file(path), token_files.TextEncoder(path)
    for text in ("One two<|endoftext|>three  four", "<|endoftext|>", "<|endoftext|> <|endoftext|>\n", "One <|endoftext> two"):
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encode("<|endoftext|>"), "<u4").tolist() == [50256]


def test_texts_encoded_together_have_the_tokenizers_ids():
    """Different gaps, first parts and empty texts in one batch, and the marker of an added token."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["", "one two two", " two", "1one 2two it's that.\nAnd", "a  b", "a \n b ", "x<|endoftext|> y", "Schön 漢字 two", "two"]
    whole = Tokenizer.from_file(path)
    wanted = [np.asarray(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert list(token_files.TextEncoder(path).encode_all(texts)) == wanted


def test_frequent_words_stay_remembered_among_rare_ones():
    computed = []
    known = token_files._Remembered(lambda word: computed.append(word) or word.encode(), most=20)
    for i in range(100):
        assert known["often"] == b"often" and known[f"rare{i}"] == f"rare{i}".encode()
    assert computed.count("often") == 1
