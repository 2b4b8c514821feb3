"""What the jobs return against plain Python, and the whole pipeline. All texts and data in them are made up."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer
from linkrank.llm import bpe, jobs

WORDS = (
    "the of and to in that it was for on with as his they at be this from have or by one had not but what all were when we "
    "there can an your which their said if do will each about how up out them then she many some so these would other into has "
    "more her two like him see time could no make than first been its who now people my made over did down only way find use may "
    "water long little very after words called just where most know river house garden window letter summer evening morning"
).split()
PERSONAL = "mail bo.b@mail.example.com, +1 (555) 555-0100 or 10.0.0.1, not 10.0.0.256; card 4111 1111 1111 1111 not 4111 1111 1111 1112"


def _text(rng, n):
    return ". ".join(" ".join(rng.choice(WORDS, 12)).capitalize() for _ in range(n // 12)) + "."


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(8)
    base = [_text(rng, 240) for _ in range(6)]
    odd = [None, "", " ", "a\0b é 日本 #$ <b>", "x\n" * 30 + "y", "\n".join(["same line here", "", "same line here"])]
    return [*base, *odd, base[0], base[1] + " " + PERSONAL, PERSONAL, "é" + base[2][:700], base[3] * 40]


def _write(spark, folder, texts, items):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    return _write(spark, str(tmp_path_factory.mktemp("tables")), texts, [(1, texts[5][100:400])])


def _by_id(rows):
    return {r.doc_id: r for r in rows.collect()}


def test_quality_columns(spark, tables, texts):
    found = _by_id(jobs.document_quality(spark, tables))
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^ \t-\r]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _personal(text):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m, d: 14 <= len(d) <= 19 and _luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m, d: 10 <= len(d) <= 15),
    }
    return sorted(
        (m.start(), order, m.end(), kind)
        for order, (kind, (pattern, valid)) in enumerate(kinds.items())
        for m in re.finditer(pattern, text)
        if valid(m[0], re.sub("[^0-9]", "", m[0]))
    )


def test_personal_data_columns(spark, tables, texts):
    found = _by_id(jobs.document_personal_data(spark, tables))
    for i, text in enumerate(texts):
        spans, r = _personal(text or ""), found[i]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        counts = Counter(kind for *_, kind in spans)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(counts[k] for k in ("email", "ip", "card", "phone"))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert found[texts.index(PERSONAL)].n_card == 1


def test_repeated_passage_columns(spark, tables, texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    found = _by_id(jobs.documents_without_repeats(spark, tables))
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for at in range(len(d) - 199):
            if seen[d[at : at + 200]] > 1:
                gone[at : at + 200] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~gone[:-1]])
        want = (len(d), gone.sum(), (gone[:-1] & ~gone[1:]).sum(), hashlib.sha256(kept).hexdigest())
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, found[i].kept_sha256) == want


def test_shard_columns(spark, tables, texts):
    rows = jobs.sharded_documents(spark, tables).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == [
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)
    ]
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert 0 <= shard < 16 and slots == list(range(len(slots)))


def test_token_columns(spark, tables, texts):
    encode = bpe._encoding(bpe.default_ranks()).encode_ordinary
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded, stored, start = _by_id(jobs.encoded_documents(spark, tables)), _by_id(jobs.stored_tokens(spark, tables)), 0
    for i, text in enumerate(t or "" for t in texts):
        ids = np.array(encode(text), "<u4").tobytes()
        assert (encoded[i].n_tokens, encoded[i].ids_sha256) == (len(ids) // 4, hashlib.sha256(ids).hexdigest())
        assert encoded[i].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert (stored[i].start, stored[i].n_tokens, stored[i].ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
