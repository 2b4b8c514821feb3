"""Site-level views: pages grouped by the web host of their current URL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.urls import url_host
from linkrank.operators.graph import link_rows
from linkrank.operators.ordering import top_per_group
from linkrank.operators.ranking import rank_order


def with_host(ranking: DataFrame) -> DataFrame:
    """Add ``host`` computed from ``url``."""
    return ranking.withColumn("host", url_host(F.col("url")))


def rank_by_host(ranking: DataFrame) -> DataFrame:
    """``(host, pages, total_rank, best_rank, best_page)`` from ``(id, url, rank)``.

    The best page is the highest rank, smallest id on ties: the maximum of
    ``(rank, -id)``, an aggregate that combines map-side like the sums.
    """
    best = F.max(F.struct(F.col("rank"), (-F.col("id")).alias("neg_id")))
    return with_host(ranking).groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("rank").alias("total_rank"),
        best.alias("_best"),
    ).select(
        "host",
        "pages",
        "total_rank",
        F.col("_best.rank").alias("best_rank"),
        (-F.col("_best.neg_id")).alias("best_page"),
    )


def top_pages_per_host(ranking: DataFrame, n: int = 3) -> DataFrame:
    """``(host, place, id, url, rank)``: the ``n`` best pages of every non-null host."""
    hosted = with_host(ranking).where(F.col("host").isNotNull())
    best = top_per_group(hosted, ["host"], rank_order(), n)
    return best.select("host", F.col("place").cast("int").alias("place"), "id", "url", "rank")


def page_hosts(urls: DataFrame) -> DataFrame:
    """``(id, host)`` for pages whose current URL has a host."""
    return urls.select("id", url_host(F.col("url")).alias("host")).where(F.col("host").isNotNull())


def host_links(web_links: DataFrame, urls: DataFrame) -> DataFrame:
    """``(src_host, dst_host, links, distinct_pairs)`` over links whose ends have hosts.

    Links are first reduced to distinct pairs with counts; the two host lookups are
    equi-joins that adaptive execution splits when one source page holds a large share
    of the pairs.
    """
    pairs = link_rows(web_links).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    hosts = page_hosts(urls)
    with_src = pairs.join(hosts.withColumnRenamed("id", "src").withColumnRenamed("host", "src_host"), "src")
    both = with_src.join(hosts.withColumnRenamed("id", "dst").withColumnRenamed("host", "dst_host"), "dst")
    return both.groupBy("src_host", "dst_host").agg(
        F.sum("n").alias("links"), F.count(F.lit(1)).alias("distinct_pairs")
    )
