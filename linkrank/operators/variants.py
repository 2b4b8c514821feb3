"""Variants of the ranking: trusted pages, merged duplicates, stability and sources of rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators.graph import active_pages, collapse_edges
from linkrank.operators.iterate import chunk_graph, damped, rank_update, run_rank_loop, write_state
from linkrank.operators.link_rank import CHAINED_UPDATES, rank_links, ranks_after
from linkrank.operators.ordering import top_n
from linkrank.session import scratch_dir


def trusted_ranks(
    spark: SparkSession, links: DataFrame, trusted: DataFrame, damping: float = 0.85, updates: int = 5
) -> DataFrame:
    """``(id, rank, trust, share)``: each page's rank and the part of it that trusted pages give.

    ``trust`` follows the same update as the rank, but only ``trusted`` pages (``id``) start
    with 1 and get the base term. Both values go through the links together.
    """
    seeds = trusted.select("id").distinct().withColumn("seed", F.lit(1.0))
    graph = chunk_graph(spark, collapse_edges(links), page_values=seeds)
    try:
        # Pages without out-links pass nothing on, so a start of 0 is as good as none.
        state = graph.pages().selectExpr(
            "id", "IF(out_degree > 0, 1D, 0D) AS rank", "coalesce(seed, 0D) AS trust", "out_degree", "chunks"
        )
        for _ in range(updates):
            state = rank_update(state, graph, damping, vectors={"rank": None, "trust": "seed"})
        state = write_state(spark, state.select("id", "rank", "trust"), scratch_dir(spark, "trusted-ranks"), updates)
    finally:
        graph.release()
    return state.withColumn("share", F.expr("trust / rank"))


def page_groups(links: DataFrame, urls: DataFrame) -> DataFrame:
    """``(id, group_id, url)`` for every page in a link: pages with one address form a group.

    The address is the URL up to its first space and counts only with ``://``. A group is named
    by its smallest page; a page without an address is its own group (``url`` null).
    """
    address = F.substring_index("url", " ", 1)
    pages = active_pages(links).join(urls.select("id", address.alias("url")), "id", "left")
    named = pages.where(F.contains("url", F.lit("://")))
    groups = named.groupBy("url").agg(F.min("id").alias("group_id"))
    alone = pages.where(~F.coalesce(F.contains("url", F.lit("://")), F.lit(False)))
    return named.join(groups, "url").select("id", "group_id", "url").unionByName(
        alone.select("id", F.col("id").alias("group_id"), F.lit(None).cast("string").alias("url"))
    )


def merged_ranks(
    spark: SparkSession, links: DataFrame, groups: DataFrame, damping: float = 0.85, updates: int = 5
) -> DataFrame:
    """Ranks of page groups ``(id, group_id, url)``: ``(id, url, pages, rank)``.

    Both ends of every link are replaced by their group; links within one become self-links.
    Repeated links are counted up before and after, so little is left to move.
    """
    group = groups.select("id", "group_id")
    merged = (
        collapse_edges(links)
        .join(group.withColumnsRenamed({"id": "src", "group_id": "new_src"}), "src")
        .join(group.withColumnsRenamed({"id": "dst", "group_id": "new_dst"}), "dst")
        .groupBy(F.col("new_src").alias("src"), F.col("new_dst").alias("dst"))
        .agg(F.sum("mult").alias("mult"))
    )
    loop = run_rank_loop(spark, merged, damping=damping, max_iter=updates, min_diff=0.0, steps_per_write=CHAINED_UPDATES)
    ranks = loop.ranks.select("id", "rank")
    sizes = groups.groupBy(F.col("group_id").alias("id")).agg(F.first("url").alias("url"), F.count(F.lit(1)).alias("pages"))
    return sizes.join(ranks, "id")


def top_k_stability(
    spark: SparkSession, links: DataFrame, sizes: Sequence[int], damping: float = 0.85, updates: int = 50
) -> DataFrame:
    """``(k, iteration, pages, overlap, same_place, stable)``: how the best ``k`` pages change.

    The best pages of every iteration are kept with their places while the loop runs; the
    states themselves are not. ``stable`` holds from where the best ``k`` stay the same pages.
    """
    root = scratch_dir(spark, "top-pages")
    order = [F.round("rank", 9).desc(), F.col("id").asc()]

    def keep(step: int, state: DataFrame) -> None:
        if step:
            top_n(state.select("id", "rank"), order, max(sizes)).select("id", "place").write.parquet(f"{root}/iteration={step}")

    rank_links(spark, links, damping, updates, 0.0, on_state=keep)
    best = spark.read.schema("id bigint, place int, iteration int").parquet(root)
    best = best.withColumn("k", F.explode(F.array(*[F.lit(int(k)) for k in sizes]))).where("place <= k")
    before = best.select("k", "id", (F.col("iteration") + 1).alias("iteration"), F.col("place").alias("before"))
    compared = best.where("iteration > 1").join(before, ["k", "id", "iteration"], "left").groupBy("k", "iteration").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count("before").alias("overlap"),
        F.count_if(F.col("before") == F.col("place")).alias("same_place"),
    )
    later = Window.partitionBy("k").orderBy(F.desc("iteration"))
    return compared.withColumn("stable", F.min(F.expr("overlap = pages")).over(later))


def rank_sources(spark: SparkSession, links: DataFrame, damping: float = 0.85, updates: int = 5) -> DataFrame:
    """``(id, src, links, given, share)``: what each linking page gives to a page's rank.

    A page's rank after the last update is its base term plus what its linkers gave, so the
    last update is done here, link by link.
    """
    edges = collapse_edges(links)
    senders = ranks_after(spark, links, updates - 1, damping).where("out_degree > 0")
    given = edges.join(senders.withColumnRenamed("id", "src"), "src").select(
        F.col("dst").alias("id"), "src", F.col("mult").alias("links"),
        (F.lit(float(damping)) * F.col("mult") * F.col("rank") / F.col("out_degree")).alias("given"),
    )
    path = scratch_dir(spark, "rank-given")
    given.write.parquet(path)
    given = spark.read.schema(given.schema).parquet(path)
    # A sum and a join, not a window: all linkers of a popular page never meet in one task.
    totals = given.groupBy("id").agg((damped("0D", damping) + F.sum("given")).alias("_total"))
    return given.join(totals, "id").select("id", "src", "links", "given", (F.col("given") / F.col("_total")).alias("share"))
