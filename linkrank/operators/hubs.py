"""Hub and authority scores: good guides link to good pages, and good pages are linked by good guides."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.graph import collapse_edges
from linkrank.operators.iterate import CHUNK_TARGETS, edge_partitions
from linkrank.session import remove_own_tree, scratch_dir


def hubs_and_authorities(
    spark: SparkSession, links: DataFrame, rounds: int = 20, chunk_targets: int = CHUNK_TARGETS
) -> DataFrame:
    """``(id, hub, authority)`` of every page in ``links`` (``src``, ``dst``) after ``rounds`` rounds.

    All hub scores start at 1. In a round, an authority becomes the sum of the hub scores that link to the page,
    then a hub score the sum of the authorities it links to; repeated links count each time. The squares
    of either column sum to 1.

    Repeated links are one row with a count. They are kept twice, partitioned by either end, so that only
    scores move in a round. The links of a page with more than ``chunk_targets`` partners are spread over
    several tasks. A round's scores are written with the sum of their squares taken on the way, so lineage
    stays short and no extra pass scales them. The scores that are summed combine before the shuffle, which
    absorbs pages with a huge share of all links.
    """
    if rounds < 1:
        raise ValueError(f"rounds must be at least 1, got {rounds}")
    path, seen = scratch_dir(spark, "hubs"), Observation()
    collapse_edges(links).observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(f"{path}/edges")
    edges = spark.read.schema("src bigint, dst bigint, mult bigint").parquet(f"{path}/edges")
    partitions = edge_partitions(spark, seen.get["rows"])

    def kept(giver: str, taker: str) -> tuple[DataFrame, DataFrame]:
        """Links partitioned by the page that gives its score, and the pages whose links are in several chunks."""
        chunks = F.ceil(F.count(F.lit(1)) / F.lit(int(chunk_targets))).cast("int").alias("chunks")
        edges.groupBy(F.col(giver).alias("id")).agg(chunks).where("chunks > 1").write.parquet(f"{path}/large-{giver}")
        # At most one row in ``chunk_targets`` links.
        large = F.broadcast(spark.read.schema("id bigint, chunks int").parquet(f"{path}/large-{giver}"))
        rows = edges.selectExpr(f"{giver} AS id", f"{taker} AS taker", "mult").join(large, "id", "left")
        rows = rows.selectExpr("id", "CAST(pmod(xxhash64(taker), coalesce(chunks, 1)) AS INT) AS chunk", "taker", "mult")
        return rows.repartition(partitions, "id", "chunk").persist(), large

    def store(scores: DataFrame, name: str) -> DataFrame:
        """The scores, scaled so that their squares sum to 1."""
        squares = Observation()
        scores.observe(squares, F.sum(F.col("score") * F.col("score")).alias("total")).write.parquet(f"{path}/{name}")
        length = math.sqrt(squares.get["total"] or 1.0)
        return spark.read.schema("id bigint, score double").parquet(f"{path}/{name}").withColumn("score", F.col("score") / length)

    def passed(scores: DataFrame, givers: tuple[DataFrame, DataFrame]) -> DataFrame:
        rows, large = givers
        sent = scores.join(large, "id", "left").selectExpr("id", "explode(sequence(0, coalesce(chunks, 1) - 1)) AS chunk", "score")
        given = sent.hint("shuffle_hash").join(rows, ["id", "chunk"])
        return given.groupBy(F.col("taker").alias("id")).agg(F.sum(F.col("mult") * F.col("score")).alias("score"))

    out, back = kept("src", "dst"), kept("dst", "src")
    try:
        hubs = edges.select(F.col("src").alias("id")).distinct().withColumn("score", F.lit(1.0))
        for number in range(1, rounds):
            hubs = store(passed(passed(hubs, out), back), f"hubs-{number}")
            if number > 1:
                remove_own_tree(spark, f"{path}/hubs-{number - 1}")
        authorities = store(passed(hubs, out), "authorities")
        hubs = store(passed(authorities, back), f"hubs-{rounds}")
    finally:
        for rows, _ in (out, back):
            rows.unpersist()
    both = hubs.withColumnRenamed("score", "hub").join(authorities.withColumnRenamed("score", "authority"), "id", "full")
    return both.na.fill(0.0, ["hub", "authority"]).select("id", "hub", "authority")
