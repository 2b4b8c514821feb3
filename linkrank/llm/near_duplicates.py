"""Near duplicates by an exact Jaccard join over word shingles, with PartEnum signatures.

Two sets whose Jaccard similarity reaches the threshold have similar sizes and differ in few
elements. So sets are put into size bands, and for each band the number ``k`` of elements in which
two similar sets can differ is known. The domain of shingles is split into more than ``k / 2``
groups of two parts. If two sets differ in at most ``k`` elements, some group has a part in which
they are equal. Enumerating the parts of every group gives each set's signatures, and similar
sets in the same or neighbouring bands share at least one. The join therefore misses no link.

Large groups of copies don't make all their pairs:

1. texts with equal sets count as one node;
2. in a first pass each node is paired with the smallest node of every signature it shares;
3. only nodes of different components so far are compared further. Those that may be similar are
   gathered in clusters by one link a node, and compared on their whole sets there. Signatures and
   clusters of very many nodes are compared in blocks, which run as separate tasks.

Parity sketches with about a bit for every element rule out most pairs that differ in too many
elements. The others are verified on their whole sets: once two components have met, the remaining
pairs between their nodes need no more verifying.

Sets are compared by 64-bit hashes of shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.components import components
from linkrank.llm.word_hashes import BY_SPACE, batched, hash_words, mix
from linkrank.session import remove_own_tree, scratch_dir

_SKETCH = 1024
_BLOCK = 4096
# Elements of all sets in a block whose whole sets are compared.
_BLOCK_ELEMENTS = 2_000_000


def shingle_sets(texts: list[str], length: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle has its whole sequence as one; one without words, none.
    """
    for part in batched(texts):
        words, first = hash_words(texts[part], BY_SPACE)
        for a, b in zip(first.tolist(), first[1:].tolist()):
            n = min(length, b - a)
            if n == 0:
                yield words[:0]
                continue
            total = np.full(b - a - n + 1, n, np.uint64)
            for i in range(n):
                total = total * np.uint64(0x9E3779B97F4A7C15) + words[a + i : b - n + i + 1]
            yield np.unique(mix(total))


class Bands:
    """Size bands and the number of differing elements each allows, for a threshold in per cent."""

    def __init__(self, percent: int) -> None:
        self.percent, self.upper = percent, [1]
        self._groups: list[tuple[int, int]] = []

    def _next(self) -> None:
        self.upper.append((self.upper[-1] + 1) * 100 // self.percent)

    def of(self, size: int) -> int:
        while self.upper[-1] < size:
            self._next()
        return int(np.searchsorted(self.upper, size))

    def differing(self, band: int) -> int:
        while len(self.upper) <= band:
            self._next()
        return (100 - self.percent) * 2 * self.upper[band] // (100 + self.percent)

    def groups(self, band: int) -> tuple[int, int]:
        """How many groups must not agree at most, and how many more there are.

        There are more of the latter than groups with an empty part in the smallest sets that the band
        is compared with, or half as many as of the former if that is out of reach.
        """
        while len(self._groups) <= band:
            at = len(self._groups)
            needed = self.differing(at) // 2
            spare, smallest = 1 + needed // 16, self.upper[max(at - 2, 0)]
            while spare < needed // 2 and 2 * (needed + spare) * math.exp(-smallest / (2 * (needed + spare))) > spare:
                spare += 1
            self._groups.append((needed, spare))
        return self._groups[band]


def signatures(elements: np.ndarray, bands: Bands) -> np.ndarray:
    """The set's signatures for its own size band and the next.

    A group may have an empty part, which very many sets share. As ``spare`` groups more than needed
    must agree, the empty parts of all but that many groups are still enough: those of the first
    ``spare - 1`` groups that have one are left out.
    """
    out, own = [], bands.of(len(elements))
    for band in (own, own + 1):
        needed, spare = bands.groups(band)
        parts = 2 * (needed + spare)
        which = (elements % np.uint64(parts)).astype(np.int64)
        sums, counts = np.zeros(parts, np.uint64), np.bincount(which, minlength=parts)
        np.add.at(sums, which, mix(elements.copy()))
        labels = np.arange(parts, dtype=np.uint64) + np.uint64(band << 40)
        found = mix(sums + labels * np.uint64(0xD6E8FEB86659FD93))
        empty = counts == 0
        first = (empty[::2] | empty[1::2]).cumsum() < spare
        out.append(found[~(empty & first.repeat(2))])
    return np.concatenate(out)


def parity_sketch(elements: np.ndarray) -> bytes:
    """For a power of two of bins, at least as many as elements, whether each holds an odd number of them.

    Two sets differ in at least as many elements as their sketches do in bits.
    """
    bins = max(_SKETCH, 1 << (len(elements) - 1).bit_length())
    counts = np.bincount((elements >> np.uint64(32)).astype(np.int64) & (bins - 1), minlength=bins)
    return np.packbits((counts & 1).astype(bool)).tobytes()


def fold(sketch: bytes, size: int) -> np.ndarray:
    """The sketch of the same set with fewer bins, in ``size`` bytes."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, size // 8), axis=0)


def _node(elements: np.ndarray) -> int:
    """The name of all texts with this set."""
    return int(mix(np.array([elements.sum(dtype=np.uint64) ^ np.uint64(len(elements))])).view(np.int64)[0])


def _features(texts: DataFrame, shingle: int) -> DataFrame:
    """Every document's set: its size, name and sketches."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, s in zip(batch["id"], shingle_sets(batch["text"].tolist(), shingle)):
                if len(s) == 0:
                    rows.append((doc_id, 0, None, None, None))
                    continue
                wide = parity_sketch(s)
                rows.append((doc_id, len(s), _node(s), fold(wide, _SKETCH // 8).tobytes(), wide))
            described = pd.DataFrame(rows, columns=["id", "n", "node", "sketch", "wide"], dtype=object)
            # Columns stay as they are: with a null among them, large integers would be rounded.
            yield described.astype({"node": "Int64"})

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(describe, f"id {kind}, n long, node long, sketch binary, wide binary")


def _signatures(texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``(sig, node)`` for all signatures of every set, once a task however many texts have the set.

    They are by far the largest data of the join, so they go into the shuffle without being stored.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bands, seen = Bands(percent), set()
        for batch in batches:
            nodes, signed = [], []
            for s in shingle_sets(batch["text"].tolist(), shingle):
                node = _node(s) if len(s) else None
                if node is not None and node not in seen:
                    seen.add(node)
                    nodes.append(node)
                    signed.append(signatures(s, bands).view(np.int64))
            yield pd.DataFrame({"node": np.array(nodes, np.int64), "signatures": pd.Series(signed, dtype=object)})

    signed = texts.select("text").mapInPandas(sign, "node long, signatures array<long>")
    return signed.select(F.explode("signatures").alias("sig"), "node")


def _far(bits: np.ndarray, i: int) -> np.ndarray:
    """In how many bits each later sketch differs from sketch ``i``."""
    return np.bitwise_count(bits[i + 1 :] ^ bits[i]).sum(axis=1, dtype=np.int64)


def _cells(rows: DataFrame, key: str, blocks: Column, columns: list[str]) -> DataFrame:
    """Rows of each ``key`` dealt into blocks, and each pair of blocks brought together as one cell."""
    return (
        rows.withColumn("blocks", blocks.cast("int"))
        .withColumn("mine", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.col(key).alias("key"), F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), *columns)
        .repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high")
    )


def _by_cell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of one cell at a time; cells of one row have nothing to compare."""
    left = None
    for batch in batches:
        rows = batch if left is None else pd.concat([left, batch], ignore_index=True)
        if len(rows) == 0:
            continue
        cell = rows[["key", "low", "high"]].to_numpy()
        starts = [0, *(np.flatnonzero((cell[1:] != cell[:-1]).any(axis=1)) + 1).tolist()]
        for a, b in zip(starts, starts[1:]):
            if b - a > 1:
                yield rows.iloc[a:b]
        left = rows.iloc[starts[-1] :]
    if left is not None and len(left) > 1:
        yield left


def _neighbours(cells: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all nodes of a cell whose sketches allow them to be similar.

    Only nodes of different components are compared. A group of nodes gets one link a node, not all its pairs.
    """

    def connect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top: dict[int, int] = {}

        def find(node: int) -> int:
            while (above := top.get(node, node)) != node:
                top[node] = node = top.get(above, above)
            return node

        for rows in _by_cell(batches):
            node, component, n = (rows[c].to_numpy(np.int64) for c in ("node", "component", "n"))
            bits = np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), -1)
            group, new = np.arange(len(rows)), []
            for i in range(len(rows) - 1):
                close = _far(bits, i) * (100 + percent) <= (100 - percent) * (n[i + 1 :] + n[i])
                close &= (component[i + 1 :] != component[i]) & (group[i + 1 :] != group[i])
                for j in (np.flatnonzero(close) + i + 1).tolist():
                    if group[i] != group[j]:
                        group[group == group[j]] = group[i]
                        # Links that follow from those of earlier cells are left out.
                        a, b = sorted((find(int(node[i])), find(int(node[j]))))
                        if a != b:
                            top[b] = a
                            new.append((a, b))
            if len(top) > 500_000:
                top.clear()
            if new:
                yield pd.DataFrame(new, columns=["a", "b"], dtype="int64")

    return cells.mapInPandas(connect, "a long, b long")


def _links(cells: DataFrame, percent: int) -> DataFrame:
    """Links between components, verified on whole sets, that connect all similar nodes of a cell."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _by_cell(batches):
            component, n, sets = rows["component"].to_numpy(np.int64), rows["n"].to_numpy(np.int64), rows["set"].tolist()
            bits = np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), -1)
            group, new = component.copy(), []
            for i in range(len(rows) - 1):
                close = _far(bits, i) * (100 + percent) <= (100 - percent) * (n[i + 1 :] + n[i])
                for j in (np.flatnonzero(close & (group[i + 1 :] != group[i])) + i + 1).tolist():
                    if group[i] != group[j]:
                        both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                        if 100 * both >= percent * (n[i] + n[j] - both):
                            new.append((component[i], component[j]))
                            group[group == group[j]] = group[i]
            if new:
                yield pd.DataFrame(new, columns=["a", "b"], dtype="int64")

    return cells.mapInPandas(verify, "a long, b long")


def _plausible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs that their sketches don't rule out, and how far ``apart`` these see them."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                far = np.zeros(len(batch), np.int64)
                for i, (x, y) in enumerate(zip(batch["x"], batch["y"])):
                    size = min(len(x), len(y))
                    far[i] = np.bitwise_count(fold(x, size) ^ fold(y, size)).sum(dtype=np.int64)
                n = batch["n"].to_numpy()
                yield batch.assign(apart=far / n).loc[far * (100 + percent) <= (100 - percent) * n, ["a", "b", "apart"]]

    left = nodes.select(F.col("node").alias("a"), F.col("n").alias("p"), F.col("wide").alias("x"))
    right = nodes.select(F.col("node").alias("b"), F.col("n").alias("q"), F.col("wide").alias("y"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", (F.col("p") + F.col("q")).alias("n"), "x", "y")
    return both.mapInPandas(compare, "a long, b long, apart double")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """Every document with its ``n_shingles`` and ``component_id``.

    Two documents link when the Jaccard similarity of their sets of ``shingle``-word shingles is at
    least ``percent`` per cent. ``component_id`` is the smallest id that links lead to, the document's
    own included. Only A-Z are lower-cased. Texts without words link with nothing, nor do rows with a
    null id. Ids must be unique. Long texts count in full; an empty table gives no rows.
    """
    spark = documents.sparkSession
    written: list[str] = []

    def saved(df: DataFrame, name: str) -> DataFrame:
        path = scratch_dir(spark, name)
        df.write.parquet(path)
        written.append(path)
        return spark.read.parquet(path)

    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    features = saved(_features(texts, shingle), "shingles")

    by_signature = Window.partitionBy("sig")
    shared = saved(
        _signatures(texts, shingle, percent)
        .withColumn("pivot", F.min("node").over(by_signature))
        .withColumn("last", F.max("node").over(by_signature))
        .where("pivot != last")
        .select("sig", "node", "pivot")
        .distinct(),
        "shared",
    )
    nodes = features.join(shared.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("n", "sketch", "wide")))
    nodes = saved(nodes, "nodes")

    def sets_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch["text"].tolist(), shingle)]
            yield pd.DataFrame({"node": batch["node"], "set": pd.Series(sets, dtype=object)})

    def sets_in(pairs: DataFrame) -> DataFrame:
        # Written first, so that Spark knows its size and moves the texts only if it is large.
        wanted = saved(nodes.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node").select("id", "node"), "wanted")
        return saved(texts.join(wanted, "id").select("node", "text").mapInPandas(sets_of, "node long, set array<long>"), "sets")

    def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        both = F.size(F.array_intersect("x", "y"))
        return (
            pairs.join(sets.select(F.col("node").alias("a"), F.col("set").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("set").alias("y")), "b")
            .where(100 * both >= percent * (F.size("x") + F.size("y") - both))
            .select("a_top", "b_top")
        )

    def joined_by(links: DataFrame, tops: DataFrame) -> DataFrame:
        """Each node's component after joining those that the links connect."""
        joined = components(links).select(F.col("node").alias("component"), F.col("component").alias("joined"))
        return saved(tops.join(joined, "component", "left").select("node", F.coalesce("joined", "component").alias("component")), "components")

    def merged(tops: DataFrame, pairs: DataFrame, *choices: list[str]) -> DataFrame:
        """Each node's component after joining the components that links among ``pairs`` connect.

        Each choice verifies the likeliest pair for every value of its columns; in the end all pairs
        are verified whose nodes are still apart. Components found earlier count as one node, so a
        large group shrinks to one before further links are looked at.
        """
        before = len(written)
        sets = sets_in(pairs)
        left, right = (F.col("component").alias(f"{c}_top") for c in "ab")
        for columns in (*choices, ["a", "b"]):
            apart = (
                pairs.join(tops.select(F.col("node").alias("a"), left), "a")
                .join(tops.select(F.col("node").alias("b"), right), "b")
                .where("a_top != b_top")
            )
            best = F.min_by(F.struct(*(F.col(c).alias(c) for c in ("a", "b", "a_top", "b_top"))), F.struct("apart", "a", "b"))
            chosen = apart.groupBy(columns).agg(best.alias("pair")).select("pair.*")
            tops = joined_by(linked(chosen, sets).select(F.col("a_top").alias("a"), F.col("b_top").alias("b")), tops)
        # Only the last table of components is read again.
        for path in written[before:-1]:
            remove_own_tree(spark, path)
        return tops

    to_pivots = shared.where("node != pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    plausible = saved(_plausible(to_pivots, nodes, percent), "pairs")
    tops = merged(nodes.select("node", F.col("node").alias("component")), plausible, ["b"], ["a_top", "b_top"])
    open_rows = (
        shared.select("sig", "node")
        .join(tops, "node")
        .withColumn("m", F.count(F.lit(1)).over(by_signature))
        .withColumn("least", F.min("component").over(by_signature))
        .withColumn("most", F.max("component").over(by_signature))
        .where("least != most")
    )
    # The sketches, much larger than the rest, only join the rows that are left.
    sketched = open_rows.join(nodes.select("node", "n", "sketch"), "node")
    cells = _cells(sketched, "sig", F.ceil(F.col("m") / _BLOCK), ["node", "component", "n", "sketch"])
    # Nodes that may be similar end up in one cluster, where their whole sets are compared.
    clusters = components(_neighbours(cells, percent)).select("node", F.col("component").alias("cluster"))
    clusters = saved(clusters.join(nodes.select("id", "node", "n", "sketch"), "node").join(tops, "node"), "clusters")
    sets = texts.join(clusters.select("id", "node"), "id").select("node", "text").mapInPandas(sets_of, "node long, set array<long>")
    in_cluster = Window.partitionBy("cluster")
    blocks = F.greatest(F.ceil(F.count(F.lit(1)).over(in_cluster) / _BLOCK), F.ceil(F.sum("n").over(in_cluster) / _BLOCK_ELEMENTS))
    members = clusters.withColumn("n_blocks", blocks).join(sets, "node")
    tops = joined_by(_links(_cells(members, "cluster", F.col("n_blocks"), ["component", "n", "sketch", "set"]), percent), tops)
    grouped = features.select("id", "n", "node").join(tops, "node", "left")
    group = F.coalesce("component", "node")
    smallest = grouped.where("node is not null").groupBy(group.alias("g")).agg(F.min("id").alias("component_id"))
    return grouped.withColumn("g", group).join(smallest, "g", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
