"""Building the link graph: link rows, collapsed edges, degrees and adjacency lists.

A graph is any DataFrame with ``src`` and ``dst`` columns; every row is one link, so
repeated links and self-links count every time they occur. The ranking loop works on
*collapsed* edges ``(src, dst, mult)`` (one row per distinct pair with its multiplicity),
which keeps the per-iteration join small without changing any rank: a pair seen ``m``
times passes ``m`` shares of its source's rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def link_rows(web_links: DataFrame) -> DataFrame:
    """Links that take part in ranking: rows with a resolved target, every row kept."""
    return web_links.where(F.col("dst").isNotNull()).select("src", "dst")


def collapse_edges(links: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per distinct ``(keys, src, dst)`` with ``mult`` = how often it occurs.

    The aggregation is partial on the map side, so a page that is the source of a large
    share of all links is pre-combined in every scan task before the shuffle.
    """
    return links.groupBy(*keys, "src", "dst").agg(F.count(F.lit(1)).alias("mult"))


def out_degrees(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys, src, out_degree, targets)`` from collapsed edges."""
    return edges.groupBy(*keys, "src").agg(
        F.sum("mult").alias("out_degree"), F.count(F.lit(1)).alias("targets")
    )


def initial_state(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Iteration 0 of the rank state: rank 1.0 for every page with an out-link.

    Returns ``(keys, id, rank, out_degree)``. Pages that are only link targets get no row.
    """
    return out_degrees(edges, keys).select(
        *keys,
        F.col("src").alias("id"),
        F.lit(1.0).alias("rank"),
        F.col("out_degree"),
    )


def _expand_sorted(pairs: Column) -> Column:
    """Sorted ``array<struct<dst, mult>>`` to the sorted target list with repeats."""
    return F.flatten(F.transform(F.sort_array(pairs), lambda p: F.array_repeat(p["dst"], p["mult"].cast("int"))))


def build_adjacency(links: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Adjacency lists: ``(keys, id, outlinks, out_degree, distinct_targets)``.

    ``outlinks`` holds every target of the source sorted ascending with repeats kept.
    Repeats are first collapsed into ``(dst, mult)`` pairs by a partial aggregation, so the
    list for a very busy source is assembled from one entry per distinct target.
    """
    edges = collapse_edges(links, keys)
    return edges.groupBy(*keys, "src").agg(
        _expand_sorted(F.collect_list(F.struct("dst", "mult"))).alias("outlinks"),
        F.sum("mult").alias("out_degree"),
        F.count(F.lit(1)).alias("distinct_targets"),
    ).withColumnRenamed("src", "id")


def init_ranks(adjacency: DataFrame) -> DataFrame:
    """Rank 1.0 for each adjacency row: ``(id, rank, outlinks, ...)``."""
    return adjacency.withColumn("rank", F.lit(1.0))


def active_pages(links: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct ids that appear as source or target of a link."""
    return (
        links.select(*keys, F.col("src").alias("id"))
        .unionByName(links.select(*keys, F.col("dst").alias("id")))
        .distinct()
    )
