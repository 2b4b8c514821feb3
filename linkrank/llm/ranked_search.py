"""Ranked lexical search with bit-sliced Bloom signatures.

Every document gets a signature: each of its terms sets two bits. The signatures of a block of
documents are stored by bit, so that one row holds the same bit of all documents. Combining the two
rows of a term tells which documents may hold it. That is never too few, at times too many.

Adding up the terms' weights over these rows, times the most that a term can be worth in each
document, gives an upper bound of every document's score. The documents are then scored exactly from
the highest bound down, until no bound reaches the worst of the best found so far. A second set of
signatures, of the terms that a document repeats, keeps the bounds tight.

Every task returns its best documents for each query, and Spark merges them. Documents are never moved.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.word_hashes import BY_LETTER, batched, hash_words
from linkrank.session import scratch_dir

SIGNATURE_BITS = 4096
BLOCK_DOCUMENTS = 2048
#: Characters of query texts searched for at once; more queries take further passes.
BLOCK_QUERY_CHARS = 4_000_000


@dataclass
class Queries:
    """A block of queries: their distinct terms, and each query's terms with its repeats."""

    ids: list
    terms: np.ndarray  # sorted hashes
    uses: list[tuple[np.ndarray, np.ndarray]]  # positions in ``terms`` and counts

    @classmethod
    def of(cls, rows: list) -> Queries:
        hashes, first = hash_words([r[1] or "" for r in rows], BY_LETTER)
        terms = np.unique(hashes)
        uses = [np.unique(np.searchsorted(terms, hashes[a:b]), return_counts=True) for a, b in zip(first, first[1:])]
        return cls([r[0] for r in rows], terms, uses)


@dataclass
class Block:
    """Term counts of some documents: distinct terms sorted within each document."""

    terms: np.ndarray
    counts: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.Series, Block]]:
    """Ids and term counts of the documents, in blocks of bounded size (a long text may be alone)."""
    for batch in batches:
        texts = batch["text"].tolist()
        for part in batched(texts):
            for at in range(part.start, part.stop, BLOCK_DOCUMENTS):
                rows = slice(at, min(at + BLOCK_DOCUMENTS, part.stop))
                hashes, first = hash_words(texts[rows], BY_LETTER)
                for a, b in zip(first.tolist(), first[1:].tolist()):
                    hashes[a:b].sort()
                lengths = np.diff(first)
                owners = np.repeat(np.arange(len(lengths)), lengths)
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
                begins = np.flatnonzero(new)
                owners = owners[begins]
                yield batch["id"].iloc[rows], Block(
                    hashes[begins], np.diff(np.append(begins, len(hashes))), owners,
                    np.searchsorted(owners, np.arange(len(lengths) + 1)), lengths,
                )


def bit_slices(terms: np.ndarray, owners: np.ndarray, documents: int) -> np.ndarray:
    """One packed row for each signature bit, with a bit for every document."""
    rows = np.zeros((SIGNATURE_BITS, documents), bool)
    for bit in _bits(terms):
        rows[bit, owners] = True
    return np.packbits(rows, axis=1)


def _bits(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = np.uint64(SIGNATURE_BITS)
    return (terms % size).astype(np.int64), ((terms >> np.uint64(32)) % size).astype(np.int64)


def may_hold(slices: np.ndarray, terms: np.ndarray, documents: int) -> np.ndarray:
    """For every term and document, whether the document's signature has both bits of the term."""
    first, second = _bits(terms)
    return np.unpackbits(slices[first] & slices[second], axis=1, count=documents)


def worth(count: np.ndarray, damp: np.ndarray) -> np.ndarray:
    """What a term is worth for a weight of 1, by its count and the document's length factor."""
    return 1_000_000_000 * count // (1000 * count + 8 * damp)


def _statistics(documents: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms with repeats, and for each given term the documents with it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(len(terms) + 2, np.int64)
        for _, block in blocks(batches):
            at = np.searchsorted(terms, block.terms)
            at[at == len(terms)] = 0
            if len(terms):
                found[:-2] += np.bincount(at[terms[at] == block.terms], minlength=len(terms))
            found[-2:] += (block.lengths > 0).sum(), block.lengths.sum()
        here = np.flatnonzero(found)
        yield pd.DataFrame({"term": here, "n": found[here]})

    sums = documents.mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    total = np.zeros(len(terms) + 2, np.int64)
    for row in sums.collect():  # no more rows than the queries have terms
        total[row["term"]] = row["n"]
    return int(total[-2]), int(total[-1]), total[:-2]


def _best(documents: DataFrame, queries: Queries, top: int) -> DataFrame:
    """Each task's ``top`` documents for every query: ``(query, id, score)``."""
    n_documents, n_terms, holders = _statistics(documents, queries.terms)
    weights = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * holders + 1))).astype(np.int64)
    terms, uses = queries.terms, [(at, counts * weights[at]) for at, counts in queries.uses]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list[tuple[int, int]]] = [[] for _ in uses]
        for ids, block in blocks(batches):
            if len(block.terms):
                search_block(ids.to_numpy(np.int64), block, best)
        found = [(q, -doc, score) for q, heap in enumerate(best) for score, doc in heap]
        yield pd.DataFrame(found, columns=["query", "id", "score"], dtype="int64")

    def search_block(ids: np.ndarray, block: Block, best: list[list[tuple[int, int]]]) -> None:
        size = len(ids)
        damp = 25 + 75 * block.lengths * n_documents // n_terms
        most = np.zeros(size, np.int64)
        np.maximum.at(most, block.owners, block.counts)
        repeated = block.counts > 1
        present = may_hold(bit_slices(block.terms, block.owners, size), terms, size).astype(np.float32)
        again = may_hold(bit_slices(block.terms[repeated], block.owners[repeated], size), terms, size).astype(np.float32)
        once, more = worth(np.minimum(most, 1), damp), worth(most, damp)
        for heap, (at, weight) in zip(best, uses):
            if not len(at):
                continue
            # Single precision may round down, so the bound is raised by more than it can lose.
            w = weight.astype(np.float32)
            bound = (w @ present[at]) * once + (w @ again[at]) * (more - once)
            bound = bound * 1.0001 + 1
            least = heap[0][0] if len(heap) == top else 1
            open_rows = np.flatnonzero(bound >= least)
            for d in open_rows[np.argsort(-bound[open_rows])].tolist():
                if len(heap) == top and bound[d] < heap[0][0]:
                    break
                own = slice(block.starts[d], block.starts[d + 1])
                place = np.minimum(np.searchsorted(block.terms[own], terms[at]), own.stop - own.start - 1)
                if own.start == own.stop:
                    continue
                hit = block.terms[own][place] == terms[at]
                score = int((weight[hit] * worth(block.counts[own][place[hit]], damp[d])).sum())
                if score > 0:
                    (heapq.heappushpop if len(heap) == top else heapq.heappush)(heap, (score, -int(ids[d])))

    return documents.mapInPandas(search, "query int, id long, score long")


def search(documents: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best documents for every query: ``(item_id, rank, doc_id, score)``.

    ``documents`` has an integer ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``.
    Terms are runs of letters and digits, A-Z lower-cased, any character beyond ASCII counting as a
    letter. A term weighs more the fewer documents hold it, repeats add less each time, and long
    documents are damped. Equal scores go by ``doc_id``. Documents that score 0 are not returned, so
    a query without terms, or none that occurs, has no rows. Null texts have no terms. Documents with a
    null id count for the weights only. Repeated query rows count once; rows that share an id but not
    the text are queries of their own.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    known = texts.withColumn("id", F.coalesce("id", F.lit(NO_ID)))
    folder, block = scratch_dir(spark, "search"), 0
    id_type = queries.schema["item_id"].dataType.simpleString()

    def run(rows: list, block: int) -> None:
        found = _best(known, Queries.of(rows), top).where(F.col("id") != NO_ID)
        places = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        ranked = found.withColumn("rank", F.row_number().over(places)).where(F.col("rank") <= top)
        names = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], f"query int, item_id {id_type}")
        ranked.join(names, "query").select("item_id", "rank", F.col("id").alias("doc_id"), "score").write.parquet(f"{folder}/block={block}")

    rows, chars = [], 0
    for row in queries.select("item_id", "text").distinct().toLocalIterator():
        rows.append(row)
        chars += len(row[1] or "")
        if chars >= BLOCK_QUERY_CHARS:
            run(rows, block)
            rows, chars, block = [], 0, block + 1
    if rows or not block:
        run(rows, block)
    return spark.read.parquet(folder).drop("block")


#: Stands for a missing id while documents are searched.
NO_ID = -(2**63) + 1
