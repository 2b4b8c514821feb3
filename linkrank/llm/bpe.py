"""Byte-level BPE encoding and decoding with public rank files.

A text is first split into pre-tokens by a pattern, and each pre-token is encoded separately. Texts
up to :data:`CHUNK` characters are encoded where they lie. Longer ones are cut into overlapping
chunks that run in parallel:

1. every chunk is pre-tokenised on its own. It may begin inside a pre-token, but its boundaries
   soon fall in step with those of the chunk before it;
2. neighbours are stitched at the first boundary in their overlap that both agree on. Pieces between
   stitches are encoded separately, which gives the ids of the whole text;
3. where two chunks agree on no boundary (one unbroken run fills the overlap), they form one piece.

Decoding looks up the bytes of every id and concatenates them. Ids are stored as little-endian
unsigned 32-bit integers in one binary value.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The split pattern the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters in a chunk, and how far it reaches into the next one.
CHUNK, OVERLAP = 32_768, 1_024


def default_ranks() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=4)
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def _encoding(path: str):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_ranks(path), special_tokens={})


@lru_cache(maxsize=4)
def _tokens(path: str) -> list[bytes]:
    ranks = _ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def encode_ids(text: Column, ranks: str) -> Column:
    """The ids of each text, encoded in one go; null counts as empty."""

    def encode(batch: pd.Series) -> pd.Series:
        encode_one = _encoding(ranks).encode_ordinary
        return batch.map(lambda t: np.asarray(encode_one(t), "<u4").tobytes())

    return F.pandas_udf(encode, "binary")(F.coalesce(text, F.lit("")))


def decode_ids(ids: Column, ranks: str) -> Column:
    """The bytes that the ids stand for."""

    def decode(batch: pd.Series) -> pd.Series:
        token = _tokens(ranks).__getitem__
        return batch.map(lambda b: b"".join(map(token, np.frombuffer(b, "<u4").tolist())))

    return F.pandas_udf(decode, "binary")(ids)


def boundaries(text: str, first: int, last: int) -> list[int]:
    """Pre-token boundaries of a chunk between two positions at which its text may be cut.

    Only boundaries after a character other than white space count, since a run of white space
    is split by what follows it. The chunk's last pre-token may be cut short, so its end is none.
    """
    import regex

    ends = []
    for match in regex.finditer(PATTERN, text):
        end = match.end()
        if end > last or end == len(text):
            break
        if end >= first and not text[end - 1].isspace():
            ends.append(end)
    return ends


def _agreed(text: Column, chunk: int, overlap: int) -> tuple[Column, Column]:
    """Boundaries in a chunk's first ``overlap`` characters and in those it shares with the next."""

    def head(batch: pd.Series) -> pd.Series:
        return batch.map(lambda t: boundaries(t[: 2 * overlap], 1, overlap))

    def tail(batch: pd.Series) -> pd.Series:
        return batch.map(lambda t: [e - chunk for e in boundaries(t, chunk + 1, chunk + overlap)])

    return F.pandas_udf(head, "array<int>")(text), F.pandas_udf(tail, "array<int>")(text)


def _pieces(long_texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Long texts (``uid``, ``text``) as pieces that can be encoded separately: uid, piece, text."""
    last = F.floor((F.length("text") - 1) / chunk).cast("int")
    chunks = long_texts.select("uid", F.col("text"), F.explode(F.sequence(F.lit(0), last)).alias("i")).select(
        "uid", "i", F.col("text").substr(F.col("i") * chunk + 1, F.lit(chunk + overlap)).alias("text")
    )
    head, tail = _agreed(F.col("text"), chunk, overlap)
    order = Window.partitionBy("uid").orderBy("i")
    # The cut after chunk i, counted from where chunk i + 1 begins.
    cut = F.array_min(F.array_intersect(F.col("tail"), F.lead("head").over(order)))
    cuts = (
        chunks.repartition("uid", "i")
        .select("uid", "i", "text", head.alias("head"), tail.alias("tail"))
        .withColumn("cut", cut)
        .withColumn("begin", F.coalesce(F.lag("cut").over(order), F.lit(0)))
        .withColumn("piece", F.coalesce(F.sum(F.col("cut").isNotNull().cast("int")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    )
    part = F.col("text").substr(F.col("begin") + 1, F.lit(chunk) + F.coalesce("cut", F.lit(0)) - F.col("begin"))
    parts = F.array_sort(F.collect_list(F.struct("i", part.alias("part"))))
    return cuts.groupBy("uid", "piece").agg(F.array_join(F.transform(parts, lambda p: p["part"]), "").alias("text"))


def encode(
    documents: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP
) -> DataFrame:
    """``id_col`` and ``ids`` for every document. Ids of documents may be null or repeat."""
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    short = texts.where(F.length("text") <= chunk).select("id", encode_ids(F.col("text"), ranks).alias("ids"))
    # The number tells rows apart that share an id; it depends on the input's files only.
    long = texts.where(F.length("text") > chunk).select(
        F.struct("id", F.monotonically_increasing_id().alias("row")).alias("uid"), "text"
    )
    encoded = _pieces(long, chunk, overlap).select("uid", "piece", encode_ids(F.col("text"), ranks).alias("ids"))
    in_order = F.array_sort(F.collect_list(F.struct("piece", "ids")))
    joined = encoded.groupBy("uid").agg(
        F.aggregate(in_order, F.lit(b""), lambda done, p: F.concat(done, p["ids"])).alias("ids")
    )
    return short.unionByName(joined.select("uid.id", "ids")).withColumnRenamed("id", id_col)
