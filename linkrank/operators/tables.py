"""The crawl's persistent tables: current page URLs, link sightings, distinct link rows and in-link counts.

Each is a merged table (``merged_table``). Batches may come in any order and size, and each ``merge_*``
returns the table as it then is. ``delivery`` names a writer and numbers its batch, so that a batch which is
delivered again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import merged_table

LINK_COLUMNS = ["src", "dst", "anchor", "seen_at", "ingested_at"]
Delivery = tuple[str, int] | None


def merge_current_urls(spark: SparkSession, root: str, batch: DataFrame, delivery: Delivery = None) -> DataFrame:
    """Upsert declarations ``(page_id, url, decl_seq, declared_at)``: one row per page.

    A page's row is replaced only by a declaration with a higher ``decl_seq``;
    ``versions`` counts all declarations seen.
    """

    def combine(rows: DataFrame) -> DataFrame:
        latest = F.max_by("latest", F.col("latest.decl_seq")).alias("latest")
        return rows.groupBy("page_id").agg(latest, F.sum("versions").alias("versions"))

    declared = batch.select("page_id", F.struct("decl_seq", "url", "declared_at").alias("latest"), F.lit(1).cast("long").alias("versions"))
    merged_table.merge(spark, root, declared, ["page_id"], combine, delivery=delivery)
    return merged_table.read(spark, root)


def current_urls_view(table: DataFrame) -> DataFrame:
    """``(page_id, url, declared_at, versions)`` of the URL table."""
    return table.select("page_id", "latest.url", "latest.declared_at", "versions")


def merge_distinct_links(spark: SparkSession, root: str, batch: DataFrame, delivery: Delivery = None) -> DataFrame:
    """One row per distinct full link row (nulls equal) with ``copies``, how often it arrived."""
    rows = batch.select(*LINK_COLUMNS, F.lit(1).cast("long").alias("copies"))
    merged_table.merge(spark, root, rows, LINK_COLUMNS, _add_copies, delivery=delivery)
    return merged_table.read(spark, root)


def _add_copies(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*LINK_COLUMNS).agg(F.sum("copies").alias("copies"))


def merge_link_observations(spark: SparkSession, root: str, batch: DataFrame, delivery: Delivery = None) -> DataFrame:
    """Upsert link sightings: one row per ``(src, dst)``.

    Columns: first_seen, last_seen, sightings (all rows) and deliveries_distinct. The distinct deliveries lie
    beside the pairs in the same buckets, which keeps their count exact across batches. Rows without a
    target are not links and are skipped.
    """

    def pairs(rows: DataFrame) -> DataFrame:
        return rows.groupBy("src", "dst").agg(
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            F.sum("copies").alias("sightings"),
            F.count(F.lit(1)).alias("deliveries_distinct"),
        )

    rows = batch.where("dst IS NOT NULL").select(*LINK_COLUMNS, F.lit(1).cast("long").alias("copies"))
    merged_table.merge(spark, root, rows, ["src", "dst"], _add_copies, pairs, delivery)
    return merged_table.read(spark, root, "summary")


def merge_in_link_counts(spark: SparkSession, root: str, batch: DataFrame, delivery: Delivery = None) -> DataFrame:
    """``in_links`` and ``last_seen`` of every page that a link points to (``id``)."""

    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy("id").agg(F.sum("in_links").alias("in_links"), F.max("last_seen").alias("last_seen"))

    rows = batch.where("dst IS NOT NULL").selectExpr("dst AS id", "1L AS in_links", "seen_at AS last_seen")
    merged_table.merge(spark, root, rows, ["id"], combine, delivery=delivery)
    return merged_table.read(spark, root)
