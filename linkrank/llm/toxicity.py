"""Toxicity scores by a small recurrent network, trained here in numpy.

A text is read as its lower-cased words. Each word enters the network with two kinds of evidence,
both learned from labelled texts: how much more often the word itself occurs in toxic ones, and the
same for the characters it is made of (groups of four). So unseen forms of a known insult
still count. Windows of words overlap, and all windows of a text are scored. A gated recurrent network
reads each in both directions, an attention layer weighs its words, and the text's score comes from its
worst window, corrected for how many windows it has.

The model is trained on the driver from a bounded sample of labelled rows (:data:`SAMPLE` of each
class, texts of up to :data:`SAMPLE_CHARS` characters). Scoring runs on all whole texts in parallel.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.word_hashes import batched

SAMPLE, SAMPLE_CHARS = 1500, 20_000
WINDOW, STEP = 32, 24
HIDDEN, INPUTS = 8, 5
FOLDS = 4
WORD = re.compile(r"[^\W_]+")
_KNOWN_WORDS = 300_000
_CHUNK = 4096


def character_groups(word: str) -> list[str]:
    """Groups of four neighbouring characters of a word, with its ends marked (one if it is short)."""
    marked = f"^{word}$"
    return [marked[i : i + 4] for i in range(max(len(marked) - 3, 1))]


@dataclass
class Evidence:
    """How much more often words and character groups occur in toxic than in other texts (log odds)."""

    words: dict[str, float]
    groups: dict[str, float]
    rows: dict[str, int] = field(default_factory=dict)
    values: np.ndarray = field(default_factory=lambda: np.zeros((1024, INPUTS), np.float32))

    def _of(self, word: str) -> tuple[float, ...]:
        parts = [self.groups.get(g, 0.0) for g in character_groups(word)]
        return self.words.get(word, 0.0), max(parts), sum(parts) / len(parts), min(parts), float(word in self.words)

    def inputs(self, words: list[str]) -> np.ndarray:
        """One row of network inputs for every word."""
        if len(self.rows) > _KNOWN_WORDS:
            self.rows.clear()
        new = set(words).difference(self.rows)
        first = len(self.rows)
        if first + len(new) > len(self.values):
            self.values = np.resize(self.values, (2 * (first + len(new)), INPUTS))
        for row, word in enumerate(new, first):
            self.rows[word] = row
            self.values[row] = self._of(word)
        return self.values[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))]


def windows(inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over a text's words, at least one, and which of their places hold a word."""
    n = len(inputs)
    starts = np.arange(0, max(n - (WINDOW - STEP), 1), STEP)
    at = starts[:, None] + np.arange(WINDOW)
    held = at < n
    padded = np.concatenate([inputs, np.zeros((1, INPUTS), np.float32)])
    return padded[np.where(held, at, n)], held.astype(np.float32)


class Counts:
    """In how many toxic and other texts each word and character group occurs."""

    def __init__(self) -> None:
        self.texts = [0, 0]
        self.units = [(Counter(), Counter()), (Counter(), Counter())]

    def add(self, words: list[str], toxic: int) -> None:
        distinct = set(words)
        self.texts[toxic] += 1
        self.units[0][toxic].update(distinct)
        self.units[1][toxic].update({g for w in distinct for g in character_groups(w)})

    def evidence(self, without: Counts | None = None) -> Evidence:
        """The log odds of units in three texts or more, not counting those of ``without``."""
        less = without or Counts()
        sizes = [a - b for a, b in zip(self.texts, less.texts)]
        tables = []
        for (clean, bad), (less_clean, less_bad) in zip(self.units, less.units):
            odds = {}
            for unit in clean.keys() | bad.keys():
                a, b = clean[unit] - less_clean[unit], bad[unit] - less_bad[unit]
                if a + b >= 3:
                    value = math.log((b + 0.5) / (sizes[1] + 1)) - math.log((a + 0.5) / (sizes[0] + 1))
                    if abs(value) > 0.5:
                        odds[unit] = round(value, 3)
            tables.append(odds)
        return Evidence(*tables)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """A gated recurrent network in both directions with attention pooling: one logit per window."""

    def __init__(self, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {"attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for d in "fb":
            self.p |= {d + "x": draw(INPUTS, 3 * HIDDEN), d + "h": draw(HIDDEN, 3 * HIDDEN), d + "0": np.zeros(3 * HIDDEN, np.float32)}

    def _read(self, x: np.ndarray, held: np.ndarray, d: str, keep: list | None) -> np.ndarray:
        """The states after every word, reading forwards (``f``) or backwards (``b``)."""
        given = x @ self.p[d + "x"] + self.p[d + "0"]
        state = np.zeros((len(x), HIDDEN), np.float32)
        states = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(x.shape[1]) if d == "f" else range(x.shape[1] - 1, -1, -1):
            past = state @ self.p[d + "h"]
            gates = _sigmoid(given[:, t, : 2 * HIDDEN] + past[:, : 2 * HIDDEN])
            stay, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[:, t, 2 * HIDDEN :] + reset * past[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((t, state, stay, reset, new, past[:, 2 * HIDDEN :]))
            state = state + held[:, t, None] * (1 - stay) * (new - state)
            states[:, t] = state
        return states

    def _pool(self, states: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        score = states @ self.p["attend"] - 1e9 * (1 - held)
        weight = np.exp(score - score.max(axis=1, keepdims=True)) * held
        weight /= np.maximum(weight.sum(axis=1, keepdims=True), 1e-9)
        return weight, np.einsum("bt,bth->bh", weight, states)

    def logits(self, x: np.ndarray, held: np.ndarray) -> np.ndarray:
        out = []
        for at in range(0, len(x), _CHUNK):
            part, mask = x[at : at + _CHUNK], held[at : at + _CHUNK]
            states = np.concatenate([self._read(part, mask, d, None) for d in "fb"], axis=2)
            out.append(self._pool(states, mask)[1] @ self.p["out"] + self.p["bias"])
        return np.concatenate(out) if out else np.zeros(0, np.float32)

    def gradients(self, x: np.ndarray, held: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss, through attention and time."""
        kept = {"f": [], "b": []}
        states = np.concatenate([self._read(x, held, d, kept[d]) for d in "fb"], axis=2)
        weight, pooled = self._pool(states, held)
        error = ((_sigmoid(pooled @ self.p["out"] + self.p["bias"]) - toxic) / len(x)).astype(np.float32)
        g = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        to_pool = error[:, None] * self.p["out"]
        to_weight = np.einsum("bh,bth->bt", to_pool, states)
        to_score = weight * (to_weight - (weight * to_weight).sum(axis=1, keepdims=True))
        g["attend"] = np.einsum("bt,bth->h", to_score, states)
        to_states = weight[:, :, None] * to_pool[:, None] + to_score[:, :, None] * self.p["attend"]
        for k, d in enumerate("fb"):
            g |= {d + "x": np.zeros_like(self.p[d + "x"]), d + "h": np.zeros_like(self.p[d + "h"]), d + "0": np.zeros_like(self.p[d + "0"])}
            back = np.zeros((len(x), HIDDEN), np.float32)
            for t, before, stay, reset, new, past in reversed(kept[d]):
                back = back + to_states[:, t, k * HIDDEN : (k + 1) * HIDDEN]
                fresh = back * held[:, t, None]
                to_new = fresh * (1 - stay) * (1 - new * new)
                to_gates = np.concatenate([fresh * (before - new) * stay * (1 - stay), to_new * past * reset * (1 - reset)], axis=1)
                to_given = np.concatenate([to_gates, to_new], axis=1)
                to_past = np.concatenate([to_gates, to_new * reset], axis=1)
                g[d + "x"] += x[:, t].T @ to_given
                g[d + "0"] += to_given.sum(axis=0)
                g[d + "h"] += before.T @ to_past
                back = back - fresh * (1 - stay) + to_past @ self.p[d + "h"].T
        return g

    def fit(self, x: np.ndarray, held: np.ndarray, toxic: np.ndarray, steps: int = 400, batch: int = 128, rate: float = 0.01) -> None:
        """Adam on random batches, the rate falling to zero."""
        rng = np.random.default_rng(11)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for i in range(1, steps + 1):
            pick = rng.integers(0, len(x), batch)
            for k, g in self.gradients(x[pick], held[pick], toxic[pick]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                size = np.sqrt(square[k] / (1 - 0.999**i)) + 1e-8
                self.p[k] -= (rate * (1 - i / (steps + 1)) * mean[k] / (1 - 0.9**i) / size).astype(np.float32)


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression (Newton's method, slightly shrunk)."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = _sigmoid(x @ w)
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return w


@dataclass
class Model:
    """What scoring needs: the evidence, the network and the step from windows to texts."""

    evidence: Evidence
    network: Network
    scale: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Toxicity between 0 and 1 of each whole text."""
        words = [WORD.findall(t.lower()) for t in texts]
        inputs = self.evidence.inputs([w for ws in words for w in ws])
        parts = np.split(inputs, np.cumsum([len(ws) for ws in words])[:-1])
        return _sigmoid(_text_inputs(self.network, parts) @ self.scale)


def _text_inputs(network: Network, parts: list[np.ndarray]) -> np.ndarray:
    """For every text the logit of its worst window, how many windows it has, and a constant."""
    cut = [windows(p) for p in parts]
    counts = np.array([len(x) for x, _ in cut])
    logits = network.logits(np.concatenate([x for x, _ in cut]), np.concatenate([h for _, h in cut]))
    worst = np.maximum.reduceat(logits, np.cumsum(counts) - counts)
    return np.stack([worst, np.log(counts), np.ones(len(parts))], axis=1).astype(np.float64)


def train(texts: list[str], toxic: np.ndarray) -> Model:
    """Learn from labelled texts; without both labels, every text scores alike.

    The network must not see evidence that its own texts gave, or it would trust rare words too
    much. So each part of the texts gets its inputs from the evidence of the others.
    """
    words = [WORD.findall(t.lower()) for t in texts]
    toxic = np.asarray(toxic, np.float32)
    network = Network()
    parts: list[np.ndarray] = [np.zeros((0, INPUTS), np.float32)] * len(words)
    if len(set(toxic.tolist())) < 2:
        share = float(toxic.mean()) if len(toxic) else 0.0
        return Model(Evidence({}, {}), network, np.array([0.0, 0.0, 4.0 if share > 0.5 else -4.0]))
    every = Counts()
    for i, ws in enumerate(words):
        every.add(ws, int(toxic[i]))
    for fold in range(FOLDS):
        own = Counts()
        for i in range(fold, len(words), FOLDS):
            own.add(words[i], int(toxic[i]))
        evidence = every.evidence(without=own)
        for i in range(fold, len(words), FOLDS):
            parts[i] = evidence.inputs(words[i])
    # The label holds for the text. Its window with the most evidence is the one to learn from.
    picked = []
    for part in parts:
        x, held = windows(part)
        most = int((x[:, :, 0].clip(0) + x[:, :, 1].clip(0)).max(axis=1).argmax())
        picked.append((x[most], held[most]))
    network.fit(np.stack([x for x, _ in picked]), np.stack([h for _, h in picked]), toxic)
    scale = _logistic(_text_inputs(network, parts), toxic)
    return Model(every.evidence(), network, scale)


def training_rows(documents: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray]:
    """A bounded sample of labelled texts, the same on every run: up to :data:`SAMPLE` of each label.

    Rows are taken in the order of a hash of their id. A document labelled both ways counts as toxic, and
    of repeated ids the smallest text is taken. Rows without a label, an id or a text are left out.
    """
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Ids are picked first, so that only the texts of the sample move.
    fit = documents.where(F.length("text") <= SAMPLE_CHARS).select("doc_id").distinct().join(known, "doc_id")
    ids = [r for k in (0, 1) for r in fit.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).collect()]
    sample = documents.sparkSession.createDataFrame(ids, fit.schema)
    texts = documents.where(F.length("text") <= SAMPLE_CHARS).select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    found = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    rows = [[r for r in found if r["toxic"] == k] for k in (0, 1)]
    # Alternate, so that the parts of the sample hold both labels.
    mixed = sorted((i / max(len(part), 1), r["toxic"], r["text"]) for part in rows for i, r in enumerate(part))
    return [t for _, _, t in mixed], np.array([k for _, k, _ in mixed], np.float32)


def score(text: Column, model: Model) -> Column:
    """Toxicity between 0 and 1 of every text; null and empty texts get the score of an empty one."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.tolist()
            yield pd.Series([s for part in batched(texts) for s in model.scores(texts[part])], dtype="float64")

    return scored(F.coalesce(text, F.lit("")))
