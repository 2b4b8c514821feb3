"""Connected components of a graph of links, without collecting a node's neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.session import scratch_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for links between ``a`` and ``b``.

    Alternates the large-star and small-star steps of Kiveris and others: every node hangs its
    neighbours on its smallest one, until each hangs on its component's smallest node. Each round
    is written to the shared checkpoint folder, so a lost executor costs one round at most.
    """
    spark = links.sparkSession

    def saved(df: DataFrame) -> tuple[DataFrame, tuple]:
        """The links, written, with their number and a checksum: both stay when nothing changes."""
        path, seen = scratch_dir(spark, "links"), Observation()
        checksum = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        df.observe(seen, F.count(F.lit(1)).alias("n"), checksum.alias("sum")).write.parquet(path)
        return spark.read.schema(df.schema).parquet(path), (seen.get["n"], seen.get["sum"])

    def star(edges: DataFrame, larger_only: bool) -> DataFrame:
        """``edges`` has u and v; each u hangs some of its neighbours on the smallest of all."""
        least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = edges.join(least, "u")
        if larger_only:
            return hung.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        return hung.select("v", "m").unionByName(least.select(F.col("u").alias("v"), "m")).where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()

    edges, before = saved(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges, after = saved(star(star(both, True), False))
        if after == before:
            break
        before = after
    tops = edges.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(tops)
