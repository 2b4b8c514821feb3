"""Removes long passages that occur more than once, by a run-length index of repeated text.

A passage is a string of :data:`LENGTH` bytes; every byte that a repeated passage covers goes. Only text
that can repeat is indexed:

1. each passage has an anchor, the smallest hash of its 32-byte parts. Neighbouring passages with the
   same anchor form a piece. Equal passages have equal anchors, so pieces whose anchor occurs once in
   the corpus hold no repeat and are dropped before any text moves;
2. equal pieces are merged, and all pieces with one anchor meet in one task;
3. there a :class:`RunLengthIndex` gives the longest match of every position with any other.

A passage shared by very many documents has as many different surroundings at its ends. Anchors with more
than :data:`CROWD` different pieces would make one long task, so their passages are counted one by one
instead, by hashes that Spark spreads over all tasks.

Texts are UTF-8; null counts as empty. Matches never cross documents, but may lie in one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.word_hashes import _VALUES, _Powers, mix
from linkrank.session import scratch_dir

LENGTH, _PART = 200, 32
CROWD = 4096
_BLOCK = 1 << 20
#: Bytes indexed together. Sorting takes less than proportionally long for smaller blocks.
_INDEXED = 1 << 17


class RunLengthIndex:
    """A Burrows-Wheeler transform kept as runs, with samples at both ends of every run.

    A sample is a text position and the length of its match with the suffix sorted before (at a
    run's start) or after it (at a run's end). Within a run, a position's match is that of the
    position to its left less one, so the samples give the longest match everywhere.
    """

    def __init__(self, strings: list[bytes]) -> None:
        n = len(strings)
        # Each string ends with a symbol of its own, so that no match runs past its end.
        symbols = np.concatenate([np.append(np.frombuffer(s, np.uint8).astype(np.int64) + n, i) for i, s in enumerate(strings)])
        order = self._suffix_order(symbols)
        before = symbols[order - 1]
        edge = np.flatnonzero(before[1:] != before[:-1]) + 1
        self.size, self.runs = len(symbols), len(edge) + 1
        match = self._common(symbols, order[edge - 1], order[edge])
        self.starts = np.append(order[edge], order[0]), np.append(match, 0)
        self.ends = np.append(order[edge - 1], order[-1]), np.append(match, 0)

    @staticmethod
    def _suffix_order(symbols: np.ndarray) -> np.ndarray:
        rank, width = symbols, 1
        while True:
            shifted = np.zeros_like(rank)
            shifted[: max(0, len(rank) - width)] = rank[width:] + 1
            key = rank * (int(rank.max()) + 2) + shifted
            order = np.argsort(key)
            ordered = key[order]
            new = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
            rank = np.empty_like(new)
            rank[order] = new
            width *= 2
            if new[-1] == len(new) - 1:
                return order

    @staticmethod
    def _common(symbols: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        length, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
        while len(open_):
            same = symbols[a[open_] + length[open_]] == symbols[b[open_] + length[open_]]
            open_ = open_[same]
            length[open_] += 1
        return length

    def matches(self) -> np.ndarray:
        """For every position, the length of its longest match that starts anywhere else."""
        best = np.zeros(self.size, np.int64)
        at = np.arange(self.size)
        for positions, lengths in (self.starts, self.ends):
            value, last = np.zeros(self.size, np.int64), np.full(self.size, -1)
            value[positions], last[positions] = lengths, positions
            last = np.maximum.accumulate(last)
            known = last >= 0
            best[known] = np.maximum(best[known], value[last[known]] - (at - last)[known])
        return best


def _window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all strings of ``width`` bytes, by their start."""
    up, down = _Powers.upto(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * up[: len(data)], dtype=np.uint64)])
    return mix((sums[width:] - sums[:-width]) * down[: len(data) - width + 1])


def anchored_pieces(data: bytes) -> Iterator[tuple[int, int, int, bool]]:
    """The pieces of a text as (anchor, start, end, twice); passages starting in a piece end in it.

    ``twice`` tells that the anchor occurs more than once in the piece, so it may repeat itself.
    """
    wide = LENGTH - _PART + 1
    for at in range(0, len(data) - LENGTH + 1, _BLOCK):
        block = np.frombuffer(data, np.uint8)[at : at + _BLOCK + LENGTH - 1]
        parts = _window_hashes(block, _PART)
        padded = np.full(-(-len(parts) // wide) * wide, np.iinfo(np.uint64).max, np.uint64)
        padded[: len(parts)] = parts
        rows = padded.reshape(-1, wide)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(parts) - wide + 1
        least = np.minimum(back[:n], ahead[wide - 1 : wide - 1 + n]).view(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), n]):
            twice = np.count_nonzero(parts[a : b + wide - 1].view(np.int64) == least[a]) > 1
            yield int(least[a]), at + a, at + b + LENGTH - 1, twice


def _whole_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by anchor, cut only between anchors."""
    left = None
    for batch in batches:
        rows = batch if left is None else pd.concat([left, batch], ignore_index=True)
        if len(rows):
            first = int(np.searchsorted(rows["anchor"], rows["anchor"].iloc[-1]))
            left = rows.iloc[first:]
            yield rows.iloc[:first]
    if left is not None:
        yield left


def _covered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated parts of pieces sorted by anchor; whole anchors are indexed together."""

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        pieces = [bytes(p) for p in rows["piece"]]
        long = RunLengthIndex(pieces).matches() >= LENGTH
        out, at = [], 0
        for anchor, key, n, piece in zip(rows["anchor"], rows["key"], rows["n"], pieces):
            hit = np.flatnonzero(long[at : at + len(piece)])
            at += len(piece) + 1
            if n > 1:
                out.append((anchor, key, 0, len(piece)))
            elif len(hit):
                cut = np.flatnonzero(np.diff(hit) > LENGTH) + 1
                out += [(anchor, key, int(h[0]), int(h[-1]) + LENGTH) for h in np.split(hit, cut)]
        return pd.DataFrame(out, columns=["anchor", "key", "from", "to"])

    held, size = [], 0
    for batch in _whole_anchors(batches):
        alone: list[tuple] = []
        for _, group in batch.groupby("anchor", sort=False):
            if len(group) == 1 and not group["twice"].iloc[0]:
                # All pieces with this anchor are equal and hold no repeat inside, so they go whole.
                row = group.iloc[0]
                alone.append((row["anchor"], row["key"], 0, len(row["piece"])))
                continue
            if size > _INDEXED:
                yield index(pd.concat(held))
                held, size = [], 0
            held.append(group)
            size += int(group["piece"].map(len).sum())
        yield pd.DataFrame(alone, columns=["anchor", "key", "from", "to"])
    if held:
        yield index(pd.concat(held))


def _passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hashes of all passages of each piece."""
    for batch in batches:
        hashes = [_window_hashes(np.frombuffer(p, np.uint8), LENGTH).view(np.int64) for p in batch["piece"]]
        yield batch[["anchor", "key", "n"]].assign(passages=pd.Series(hashes, index=batch.index, dtype=object))


def _covered_in_crowds(pieces: DataFrame) -> DataFrame:
    """Repeated parts of pieces, found by counting equal passages with equal anchors.

    Passages that start within one :data:`LENGTH` of a piece cover it without a gap, so each such
    stretch gives at most one part.
    """
    hashed = pieces.mapInPandas(_passages, "anchor long, key long, n long, passages array<long>")
    each = hashed.select("anchor", "key", "n", F.posexplode("passages").alias("at", "passage"))
    again = each.groupBy("anchor", "passage").agg(F.sum("n").alias("times")).where("times > 1").select("anchor", "passage")
    parts = each.join(again, ["anchor", "passage"], "left_semi").groupBy("anchor", "key", F.floor(F.col("at") / LENGTH).alias("stretch"))
    return parts.agg(F.min("at").alias("from"), (F.max("at") + LENGTH).alias("to")).select("anchor", "key", "from", "to")


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", crowd: int = CROWD) -> DataFrame:
    """Every document with its ``kept`` bytes, ``n_bytes``, ``n_removed`` and ``n_spans``.

    Ids must be unique. Both ends of a removed run may cut a character in two, so ``kept`` is binary.
    """
    spark = documents.sparkSession

    def saved(df: DataFrame, name: str) -> DataFrame:
        path = scratch_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"))
    kind = texts.schema["id"].dataType.simpleString()

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *piece) for i, data in zip(batch["id"], batch["data"]) for piece in anchored_pieces(bytes(data))]
            yield pd.DataFrame(rows, columns=["id", "anchor", "start", "end", "twice"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, data, parts in zip(batch["id"], batch["data"], batch["parts"]):
                rows = [(i, p["anchor"], p["start"], p["twice"], bytes(data[p["start"] : p["end"]])) for p in parts]
                yield pd.DataFrame(rows, columns=["id", "anchor", "start", "twice", "piece"])

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, data, gone in zip(batch["id"], batch["data"], batch["gone"]):
                data, kept, at, spans = bytes(data), [], 0, 0
                for g in sorted(gone if gone is not None else (), key=lambda g: g["from"]):
                    if g["from"] > at or not spans:
                        kept.append(data[at : g["from"]])
                        spans += 1
                    at = max(at, g["to"])
                kept = b"".join([*kept, data[at:]])
                rows.append((i, kept, len(data), len(data) - len(kept), spans))
            yield pd.DataFrame(rows, columns=["id", "kept", "n_bytes", "n_removed", "n_spans"])

    found = texts.mapInPandas(anchors, f"id {kind}, anchor long, start int, end int, twice boolean")
    again = found.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("anchor"))).where("n > 1 or twice")
    parts = again.groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "end", "twice")).alias("parts"))
    pieces = texts.join(parts, "id").mapInPandas(cut, f"id {kind}, anchor long, start int, twice boolean, piece binary")
    pieces = saved(pieces.withColumn("key", F.xxhash64("piece")), "pieces")
    distinct = pieces.groupBy("anchor", "key").agg(F.first("piece").alias("piece"), F.first("twice").alias("twice"), F.count(F.lit(1)).alias("n"))
    crowds = saved(pieces.select("anchor", "key").distinct().groupBy("anchor").count().where(F.col("count") > crowd).select("anchor"), "crowds")
    ordered = distinct.join(crowds, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    indexed = ordered.mapInPandas(_covered, "anchor long, key long, from int, to int")
    covered = saved(indexed.unionByName(_covered_in_crowds(distinct.join(crowds, "anchor", "left_semi"))), "repeats")
    gone = (
        pieces.select("id", "anchor", "key", "start")
        .join(covered, ["anchor", "key"])
        .groupBy("id")
        .agg(F.collect_list(F.struct((F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))).alias("gone"))
    )
    result = texts.join(gone, "id", "left").mapInPandas(keep, f"id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")
    return result.withColumnRenamed("id", id_col)
