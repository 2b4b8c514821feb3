"""Deals rows into shards of near-equal size by histogram sort.

Rows are ordered by a hash of their id, so each shard is a random sample of the table.
:func:`find_splitters` looks for the keys at which the running total of sizes reaches each
multiple of an even share. It counts the exact size below a few probes around every boundary
at once, keeps the closest probes on either side, and probes again between them, until each
boundary is within the tolerance or no row lies between its probes. A round brings one row per
probe to the driver, however many rows there are. Only then does :func:`deal` move the rows, once.

A shard may be far larger than one task should hold, so each is cut into pieces of equal key
range. A row's slot is its place within its piece plus the number of rows in earlier pieces.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import scratch_dir

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def _bucket(key: Column, bounds: list[int], first: int = 0) -> Column:
    """How many of the sorted bounds are at or below the key, by binary search."""
    if not bounds:
        return F.lit(first)
    mid = len(bounds) // 2
    return F.when(key < F.lit(bounds[mid]), _bucket(key, bounds[:mid], first)).otherwise(
        _bucket(key, bounds[mid + 1 :], first + mid + 1)
    )


def _below(sizes: DataFrame, probes: list[int]) -> dict[int, tuple[int, int]]:
    """Exact size and row count below each of the sorted probes."""
    counted = {
        r["b"]: (int(r["size"]), r["n"])
        for r in sizes.groupBy(_bucket(F.col("key"), probes).alias("b"))
        .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
        .collect()
    }
    out, size, rows = {}, 0, 0
    for i, probe in enumerate(probes):
        more, n = counted.get(i, (0, 0))
        size, rows = size + more, rows + n
        out[probe] = (size, rows)
    return out


def find_splitters(sizes: DataFrame, shards: int, tolerance: float = 0.001) -> list[int]:
    """The ``shards - 1`` keys that cut a table of ``key`` and ``size`` into even shares.

    Each boundary's running total is within ``tolerance`` of an even share from its target, or as
    close as the rows allow: a single row larger than that cannot be split.
    """
    total = sizes.agg(F.sum("size"), F.count(F.lit(1))).first()
    whole, rows = int(total[0] or 0), total[1]
    targets = [whole * i / shards for i in range(1, shards)]
    low = {t: (_LOWEST, 0, 0) for t in targets}
    high = {t: (_HIGHEST, whole, rows) for t in targets}

    def open_targets() -> list[float]:
        return [
            t
            for t in low
            if min(t - low[t][1], high[t][1] - t) > tolerance * whole / shards
            and high[t][2] - low[t][2] > 1
            and high[t][0] - low[t][0] > 1
        ]

    while todo := open_targets():
        probes = set()
        for t in todo:
            (a, size_a, _), (b, size_b, _) = low[t], high[t]
            guess = a + int((b - a) * (t - size_a) / max(1, size_b - size_a))
            near = (b - a) // 32
            probes |= {min(b - 1, max(a + 1, p)) for p in (guess - near, guess, guess + near, (a + b) // 2)}
        for key, (size, n) in _below(sizes, sorted(probes)).items():
            for t in todo:
                if size <= t and key > low[t][0]:
                    low[t] = (key, size, n)
                elif size > t and key < high[t][0]:
                    high[t] = (key, size, n)
    return [low[t][0] if t - low[t][1] <= high[t][1] - t else high[t][0] for t in targets]


def deal(
    rows: DataFrame,
    size: Column,
    shards: int = 16,
    id_col: str = "doc_id",
    piece_size: int = 128 << 20,
    tolerance: float = 0.001,
) -> DataFrame:
    """All rows with their ``shard`` (from 0) and ``slot`` (from 0, without gaps in a shard).

    ``size`` is what to balance, such as bytes; null counts as 0. Rows with the same id have the
    same key, so they stay in one piece; their slots are in no set order. Input columns named
    ``shard`` or ``slot`` are replaced. An empty table gives an empty result.
    """
    spark = rows.sparkSession
    keyed = rows.drop("shard", "slot").select(
        F.struct("*").alias("row"), F.xxhash64(F.col(id_col)).alias("key"), F.coalesce(size, F.lit(0)).cast("long").alias("size")
    )
    path = scratch_dir(spark, "sizes")
    keyed.select("key", "size").write.parquet(path)
    sizes = spark.read.parquet(path)
    bounds = find_splitters(sizes, shards, tolerance)
    whole = sizes.agg(F.sum("size")).first()[0] or 0
    pieces = max(1, math.ceil(whole / shards / piece_size))

    edges = F.array(*map(F.lit, [_LOWEST, *bounds, _HIGHEST]))
    start, end = (F.get(edges, F.col("shard") + i).cast("double") for i in (0, 1))
    share = (F.col("key").cast("double") - start) / F.greatest(F.lit(1.0), end - start)
    piece = F.least(F.lit(pieces - 1), F.greatest(F.lit(0), F.floor(share * pieces))).cast("int")

    def placed(df: DataFrame) -> DataFrame:
        return df.withColumn("shard", _bucket(F.col("key"), bounds).cast("int")).withColumn("piece", piece)

    earlier = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed(sizes)
        .groupBy("shard", "piece")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "piece", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("shard", "piece").orderBy("key")
    return (
        placed(keyed)
        .join(offsets, ["shard", "piece"])
        .select("row.*", "shard", (F.col("before") + F.row_number().over(within) - 1).alias("slot"))
    )
