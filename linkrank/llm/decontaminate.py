"""Finds benchmark items inside documents, also where words were changed, added or dropped.

An item with at most ``k`` edited words is cut into ``k + 1`` pieces of equal length. Each edit
touches one piece at most, so one piece is left as it was, and no match is missed wherever its edits lie.

* The pieces' hashes are looked up at every position of every document. A piece that is found
  says where its item would lie.
* Places of the same item that overlap are joined, so that each part of a document is read once an item.
* Every place is verified by the exact edit distance between the item and the text there.

Documents are searched where they lie. The items go to every task, so their total size is checked.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.word_hashes import BY_LETTER, batched, hash_words, mix

#: Words of a piece that are looked up; longer pieces are told by their beginning.
_LONGEST_PIECE = 8
_MATCH = "array<struct<item_id:long,edits:int,start:int,end:int>>"


def edit_distance_within(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Least number of word edits that turn the item into a part of the text, and that part's end."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for word in item:
        new = row + 1
        new[1:] = np.minimum(new[1:], row[:-1] + (text != word))
        row = np.minimum.accumulate(new - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words."""
    count = max(0, len(words) - length + 1)
    total = np.full(count, length, np.uint64)
    for i in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count]
    return mix(total)


class _Pieces:
    """The pieces of one length of all items, sorted by their hashes."""

    def __init__(self, length: int, pieces: list[tuple[np.ndarray, np.ndarray, int]]) -> None:
        self.length = length
        hashes = np.concatenate([h for h, _, _ in pieces])
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.offsets = np.concatenate([at for _, at, _ in pieces])[order]
        self.items = np.repeat([item for _, _, item in pieces], [len(h) for h, _, _ in pieces])[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[hashes & np.uint64(0xFFFFF)] = True

    def places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every piece found: its item's number, where it lies and where the item would begin."""
        runs = _runs(words, self.length)
        at = np.flatnonzero(self.seen[runs & np.uint64(0xFFFFF)])
        low, high = (np.searchsorted(self.hashes, runs[at], side) for side in ("left", "right"))
        counts = high - low
        at, low = np.repeat(at, counts), np.repeat(low - np.cumsum(counts) + counts, counts)
        piece = low + np.arange(len(at))
        return self.items[piece], at, at - self.offsets[piece]


class Finder:
    """Searches texts for items, given as pairs of id and text; those with under ``least_words`` words are ignored."""

    def __init__(self, items: list[tuple[int, str]], tolerance: float, least_words: int = 1) -> None:
        hashes, first = hash_words([text for _, text in items], BY_LETTER)
        found = [(k, hashes[a:b]) for (k, _), a, b in zip(items, first, first[1:]) if b - a >= max(least_words, 1)]
        self.ids, self.words = [k for k, _ in found], [w for _, w in found]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.most = (tolerance * self.sizes).astype(np.int64)
        by_length = defaultdict(list)
        for item, (words, most) in enumerate(zip(self.words, self.most.tolist())):
            piece = len(words) // (most + 1)
            length, at = min(piece, _LONGEST_PIECE), np.arange(most + 1) * piece
            by_length[length].append((_runs(words, length)[at], at, item))
        self.pieces = [_Pieces(length, pieces) for length, pieces in sorted(by_length.items())]

    def _places(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Where items may lie: number of the text, number of the item, first and end word."""
        found = [p.places(words) for p in self.pieces]
        if not sum(len(item) for item, _, _ in found):
            return
        item, at, start = (np.concatenate(column) for column in zip(*found))
        text = np.searchsorted(first, at, side="right") - 1
        order = np.lexsort((start, text, item))
        item, text, start = item[order], text[order], start[order]
        begin = np.maximum(first[text], start - self.most[item])
        end = np.minimum(first[text + 1], start + self.sizes[item] + self.most[item])
        new = np.flatnonzero(np.concatenate([[True], (item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (begin[1:] > end[:-1])]))
        last = np.concatenate([new[1:], [len(item)]]) - 1
        yield from zip(text[new].tolist(), item[new].tolist(), begin[new].tolist(), end[last].tolist())

    def find(self, texts: list[str]) -> list[list[tuple[int, int, int, int]]]:
        """For each text, its items as (item id, edits, first word, end word), best match of each."""
        words, first = hash_words(texts, BY_LETTER)
        found: list[dict[int, tuple[int, int, int, int]]] = [{} for _ in texts]
        for i, number, begin, end in self._places(words, first):
            item_id, item, most = self.ids[number], self.words[number], int(self.most[number])
            best = found[i].get(item_id)
            if end - begin < len(item) - most or best and best[1] == 0:
                continue
            edits, stop = edit_distance_within(item, words[begin:end])
            if edits <= most and (best is None or edits < best[1]):
                start = begin - int(first[i]) + max(0, stop - len(item))
                found[i][item_id] = (item_id, edits, start, begin - int(first[i]) + stop)
        return [sorted(f.values()) for f in found]


def matches(
    text: Column,
    benchmark: DataFrame,
    id_col: str = "item_id",
    text_col: str = "text",
    tolerance: float = 0.15,
    least_words: int = 5,
    most_words: int = 5_000_000,
) -> Column:
    """The benchmark items found in each text: an array of item_id, edits, start and end.

    An item is found where at most ``tolerance`` of its words were edited. Positions count words;
    ``start`` assumes a copy of the item's length. Case and punctuation are ignored. Null or
    empty texts hold nothing, and null, empty or repeated items change nothing. Items with fewer than
    ``least_words`` words are left out, as such a text stands in many documents by chance. Items that
    share an id are all looked for, and the best match counts.
    ``benchmark`` is sent to every task, and more than ``most_words`` words raise an error: search
    for a larger one in parts.
    """
    items = benchmark.where(F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    size = items.agg(F.sum(F.length(text_col))).first()[0] or 0
    if size > 6 * most_words:
        raise ValueError(f"the benchmark has {size} characters; search for it in parts")
    wanted = [tuple(r) for r in items.select(F.col(id_col).cast("long"), text_col).distinct().collect()]
    names = ("item_id", "edits", "start", "end")

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = Finder(wanted, tolerance, least_words)
        for batch in batches:
            texts = batch.tolist()
            found = [f for part in batched(texts) for f in finder.find(texts[part])]
            yield pd.Series([[dict(zip(names, m)) for m in f] for f in found], dtype=object)

    return F.pandas_udf(search, _MATCH)(F.coalesce(text, F.lit("")))
