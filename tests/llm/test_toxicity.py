"""The toxicity model: its gradients, held-out accuracy and odd input. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm import jobs, toxicity

INSULTS = ["blorfic", "zangwit", "krumpod"]  # made-up words that stand for insults


@pytest.fixture(scope="module")
def labelled():
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("aeioulmnrst"), int(n))) for n in rng.integers(2, 9, 800)]
    rows = []
    for i in range(700):
        text = list(rng.choice(words, int(rng.integers(20, 200))))
        if i % 5 == 0:
            for _ in range(1 + len(text) // 40):
                text.insert(int(rng.integers(len(text))), str(rng.choice(INSULTS)) + str(rng.choice(["", "s", "ed"])))
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    return rows


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(1)
    net = toxicity.Network()
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    x, held = rng.normal(size=(4, 6, toxicity.INPUTS)), np.ones((4, 6))
    held[1, 3:], toxic = 0, np.array([0.0, 1.0, 1.0, 0.0])

    def loss():
        p = toxicity._sigmoid(net.logits(x, held))
        return -np.mean(toxic * np.log(p) + (1 - toxic) * np.log(1 - p))

    for name, g in net.gradients(x, held, toxic).items():
        flat = net.p[name].reshape(-1)
        for i in rng.integers(0, len(flat), 3):
            old, eps = flat[i], 1e-3
            flat[i] = old + eps
            up = loss()
            flat[i] = old - eps
            down = loss()
            flat[i] = old
            assert g.reshape(-1)[i] == pytest.approx((up - down) / (2 * eps), rel=0.02, abs=2e-5), name


def test_windows_cover_every_word():
    for n in (0, 1, 31, 32, 33, 56, 57, 500):
        x, held = toxicity.windows(np.arange(1, n + 1, dtype=np.float32)[:, None].repeat(toxicity.INPUTS, 1))
        assert set(x[held > 0][:, 0].astype(int)) == set(range(1, n + 1)) and len(x) >= 1


def test_held_out_documents_are_told_apart(spark, labelled, tmp_path):
    odd = [(9001, None), (9002, ""), (9003, "..."), (9004, " ".join(["alone"] * 5000 + INSULTS * 3 + ["alone"] * 5000)), (None, "zangwit krumpod")]
    spark.createDataFrame([r[:2] for r in labelled] + odd, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, k) for i, _, k in labelled], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id: r for r in jobs.document_toxicity(spark, str(tmp_path)).collect()}
    assert len(got) == len(labelled) + len(odd) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got.values())
    tested = [(got[i].predicted, k) for i, _, k in labelled if got[i].held_out]
    assert np.mean([p for p, k in tested if k]) > 0.9 and np.mean([p for p, k in tested if not k]) < 0.02
    assert got[9001].score == got[9002].score == got[9003].score < 0.5


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(*toxicity.training_rows(docs, labels))
    assert docs.select(toxicity.score(F.col("text"), model)).first()[0] < 0.5
    assert docs.limit(0).select(toxicity.score(F.col("text"), model)).count() == 0
