"""From ranks to rankings: current URLs, URL attachment, sorting and top pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.ordering import top_n, with_place


def rank_order() -> list[Column]:
    """Descending rank, ties by ascending id."""
    return [F.col("rank").desc(), F.col("id").asc()]


def current_urls(web_nodes: DataFrame) -> DataFrame:
    """One row per declared page: ``(page_id, url, declared_at, versions)``.

    The declaration with the highest ``decl_seq`` wins, its URL kept verbatim (even when
    null and an older declaration had one). ``max_by`` over a struct keeps the winner's
    columns together; the aggregation is partial, so a page declared very often is
    reduced in every scan task before the shuffle.
    """
    latest = F.max_by(F.struct("url", "declared_at"), F.col("decl_seq"))
    return web_nodes.groupBy("page_id").agg(
        latest.alias("_latest"), F.count(F.lit(1)).alias("versions")
    ).select("page_id", "_latest.url", "_latest.declared_at", "versions")


def dedupe_nodes(nodes: DataFrame, order_col: str) -> DataFrame:
    """``(id, url)`` keeping, per id, the URL of the row with the greatest ``order_col``."""
    return nodes.groupBy("id").agg(F.max_by("url", F.col(order_col)).alias("url"))


def attach_urls(ranks: DataFrame, urls: DataFrame, on_missing: str = "null") -> DataFrame:
    """Add ``url`` to ``(id, rank, ...)`` from ``urls`` ``(id, url)``, keeping every rank.

    ``on_missing="error"`` makes the query fail naming the first ranked id whose URL is
    missing (undeclared page or null URL); ``"null"`` keeps such pages with a null URL.
    Spark chooses the join strategy by size; the URL table grows with the graph, so no
    broadcast is forced.
    """
    if on_missing not in ("null", "error"):
        raise ValueError("on_missing must be 'null' or 'error'")
    joined = ranks.join(urls.select("id", "url"), "id", "left")
    if on_missing == "error":
        url = F.coalesce(
            F.col("url"),
            F.raise_error(F.concat(F.lit("no URL for ranked page id "), F.col("id").cast("string"))),
        )
        joined = joined.withColumn("url", url)
    return joined


def sort_ranking(ranking: DataFrame) -> DataFrame:
    """All pages in descending rank, ties by ascending id, with ``place`` = 1, 2, ..."""
    return with_place(ranking, rank_order())


def top_pages(ranking: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best pages (descending rank, ties by ascending id), ``place`` = 1..n."""
    return top_n(ranking, rank_order(), n).withColumn("place", F.col("place").cast("int"))
