"""Profiles of the link graph: degrees, repeats, self-links, page roles and coverage.

All are aggregations with partial (map-side) combining, so hub pages that are the
source or target of a large share of links are reduced in each scan task first.
Distinct counts are planned by Spark as two aggregations, first on ``(key, value)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import link_rows

_DELIVERY = ["anchor", "seen_at", "ingested_at"]


def in_link_counts(web_links: DataFrame) -> DataFrame:
    """``(id, in_links, linking_pages, self)`` per link target."""
    links = link_rows(web_links)
    return links.groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("in_links"),
        F.count_distinct("src").alias("linking_pages"),
        F.max(F.col("src") == F.col("dst")).alias("self"),
    )


def distinct_linkers_estimate(web_links: DataFrame, lg_k: int = 14) -> DataFrame:
    """``(id, linking_pages)``: HyperLogLog estimate of distinct sources per target.

    The sketch lists small counts exactly and grows up to ``2**lg_k`` bins, where its error
    is about one per cent. Sketches are merged map-side, so the state per target is bounded
    however many links the page receives.
    """
    links = link_rows(web_links)
    return links.groupBy(F.col("dst").alias("id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("src", lg_k)).alias("linking_pages")
    )


def out_degree_histogram(web_links: DataFrame) -> DataFrame:
    """``(out_degree, pages, links)`` over pages with at least one out-link."""
    degrees = link_rows(web_links).groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    return degrees.groupBy("out_degree").agg(F.count(F.lit(1)).alias("pages")).select(
        "out_degree", "pages", (F.col("out_degree") * F.col("pages")).alias("links")
    )


def repeated_links(web_links: DataFrame) -> DataFrame:
    """``(src, dst, copies, exact_copies)`` for pairs seen more than once.

    ``exact_copies`` counts rows that repeat another row in every column; grouping treats
    nulls as equal, which is the rule for deliveries.
    """
    deliveries = web_links.where(F.col("dst").isNotNull()).groupBy("src", "dst", *_DELIVERY).agg(
        F.count(F.lit(1)).alias("n")
    )
    pairs = deliveries.groupBy("src", "dst").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("distinct_deliveries")
    )
    return pairs.where(F.col("copies") > 1).select(
        "src", "dst", "copies", (F.col("copies") - F.col("distinct_deliveries")).alias("exact_copies")
    )


def self_links(web_links: DataFrame) -> DataFrame:
    """``(id, self_links, out_links, share)`` for pages that link to themselves."""
    links = link_rows(web_links)
    per_page = links.groupBy(F.col("src").alias("id")).agg(
        F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("self_links"),
        F.count(F.lit(1)).alias("out_links"),
    )
    return per_page.where(F.col("self_links") > 0).withColumn(
        "share", F.col("self_links") / F.col("out_links")
    )


def links_to_undeclared_pages(web_links: DataFrame, web_nodes: DataFrame) -> DataFrame:
    """``(dst, links, linking_pages, first_seen)`` for targets no declaration names.

    The targets are reduced to one row each before the anti-join with the declared ids.
    """
    per_target = web_links.where(F.col("dst").isNotNull()).groupBy("dst").agg(
        F.count(F.lit(1)).alias("links"),
        F.count_distinct("src").alias("linking_pages"),
        F.min("seen_at").alias("first_seen"),
    )
    declared = web_nodes.select(F.col("page_id").alias("dst")).distinct()
    return per_target.join(declared, "dst", "left_anti")


def _page_link_counts(web_links: DataFrame) -> DataFrame:
    """``(id, out_links, in_links)`` for every active page, in one shuffle."""
    links = link_rows(web_links)
    sides = links.select(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")).unionByName(
        links.select(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i"))
    )
    return sides.groupBy("id").agg(
        F.sum("o").cast("long").alias("out_links"), F.sum("i").cast("long").alias("in_links")
    )


def page_roles(web_links: DataFrame, web_nodes: DataFrame) -> DataFrame:
    """``(id, role, in_links, out_links, declared)`` for every declared or linked page."""
    counts = _page_link_counts(web_links).withColumn("linked", F.lit(True))
    declared = web_nodes.select(F.col("page_id").alias("id")).distinct().withColumn("declared", F.lit(True))
    pages = counts.join(declared, "id", "full")
    out_links = F.coalesce(F.col("out_links"), F.lit(0)).cast("long")
    in_links = F.coalesce(F.col("in_links"), F.lit(0)).cast("long")
    role = (
        F.when((in_links == 0) & (out_links == 0), "isolated")
        .when(out_links == 0, "dangling")
        .when(in_links == 0, "source_only")
        .otherwise("linked")
    )
    return pages.select(
        "id",
        role.alias("role"),
        in_links.alias("in_links"),
        out_links.alias("out_links"),
        F.coalesce(F.col("declared"), F.lit(False)).alias("declared"),
    )


def graph_summary(web_links: DataFrame, web_nodes: DataFrame) -> DataFrame:
    """One row: declared, links, distinct_links, self_links, null_targets, active,
    dangling, source_only, isolated, undeclared.

    Link rows, distinct pairs and page roles are stacked into one tagged relation and
    counted by a single global aggregation (partial in every task).
    """
    kind, role = F.col("kind"), F.col("role")
    link_facts = web_links.select(
        F.lit("link").alias("kind"),
        F.col("dst").isNull().alias("null_dst"),
        (F.col("src") == F.col("dst")).alias("is_self"),
        F.lit(None).cast("string").alias("role"),
        F.lit(None).cast("boolean").alias("declared"),
    )
    pair_facts = link_rows(web_links).select("src", "dst").distinct().select(
        F.lit("pair").alias("kind"),
        F.lit(False).alias("null_dst"),
        F.lit(False).alias("is_self"),
        F.lit(None).cast("string").alias("role"),
        F.lit(None).cast("boolean").alias("declared"),
    )
    page_facts = page_roles(web_links, web_nodes).select(
        F.lit("page").alias("kind"),
        F.lit(False).alias("null_dst"),
        F.lit(False).alias("is_self"),
        "role",
        "declared",
    )
    facts = link_facts.unionByName(pair_facts).unionByName(page_facts)
    page = kind == "page"
    return facts.agg(
        F.count(F.when(page & F.col("declared"), 1)).alias("declared"),
        F.count(F.when((kind == "link") & ~F.col("null_dst"), 1)).alias("links"),
        F.count(F.when(kind == "pair", 1)).alias("distinct_links"),
        F.count(F.when((kind == "link") & F.col("is_self"), 1)).alias("self_links"),
        F.count(F.when((kind == "link") & F.col("null_dst"), 1)).alias("null_targets"),
        F.count(F.when(page & (role != "isolated"), 1)).alias("active"),
        F.count(F.when(page & (role == "dangling"), 1)).alias("dangling"),
        F.count(F.when(page & (role == "source_only"), 1)).alias("source_only"),
        F.count(F.when(page & (role == "isolated"), 1)).alias("isolated"),
        F.count(F.when(page & (role != "isolated") & ~F.col("declared"), 1)).alias("undeclared"),
    )
