"""Pages that largely the same pages link to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.ordering import with_place


def related_pages(spark: SparkSession, links: DataFrame, least_common: int = 3, percent: int = 50) -> DataFrame:
    """``(id, related_id, common, similarity)`` for every pair of related pages, ``id`` being the smaller one.

    Two pages are related if at least ``least_common`` pages link to both, and these are at least ``percent``
    per cent of the pages that link to either. No pair is lost, however many links a page has.

    The linkers of a page are put in one order for all pages, those with the fewest targets first. The first
    common linker of related pages then stands early in both lists, so only these beginnings are joined.
    Pages that link to a large share of the crawl come last and hardly ever take part. What the join
    finds is counted in full, as rows, so no page's linkers are gathered in one value.
    """
    if least_common < 1 or not 1 <= percent <= 100:
        raise ValueError(f"least_common must be at least 1 and percent from 1 to 100, got {least_common} and {percent}")
    pairs = links.select("src", "dst").distinct()
    sizes = pairs.groupBy("dst").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_common)
    spread = pairs.groupBy("src").agg(F.count(F.lit(1)).alias("targets"))
    listed = with_place(pairs.join(sizes, "dst").join(spread, "src"), [F.col("targets").asc(), F.col("src").asc()], keys=["dst"])

    # A related page shares at least so many of the n linkers, hence one before the last of these places.
    needed = F.greatest(F.lit(least_common), F.expr(f"(n * {percent} + 99) DIV 100"))
    early = listed.where(F.col("place") <= F.col("n") - needed + 1)
    small = early.select("src", F.col("dst").alias("a"), F.col("n").alias("n_a"), F.col("place").alias("place_a"))
    large = early.select("src", F.col("dst").alias("b"), F.col("n").alias("n_b"), F.col("place").alias("place_b"))
    at_most = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b")) + 1
    candidates = (
        small.join(large, "src")
        .where("n_a < n_b OR (n_a = n_b AND a < b)")
        .where((at_most >= least_common) & (at_most * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent))
        .select("a", "b", (F.col("n_a") + F.col("n_b")).alias("both"))
        .distinct()
    )
    of_small = listed.select(F.col("dst").alias("a"), "src")
    of_large = listed.select(F.col("dst").alias("b"), "src")
    counted = candidates.join(of_small, "a").join(of_large, ["b", "src"]).groupBy("a", "b", "both").agg(F.count(F.lit(1)).alias("common"))
    either = F.col("both") - F.col("common")
    return counted.where((F.col("common") >= least_common) & (F.col("common") * 100 >= either * percent)).select(
        F.least("a", "b").alias("id"), F.greatest("a", "b").alias("related_id"), "common", (F.col("common") / either).alias("similarity")
    )
