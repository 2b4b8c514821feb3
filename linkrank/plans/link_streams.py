"""Streaming jobs over the crawl tables, each run to the end of its input.

Each function reads its table as a file stream, runs the streaming query until all
rows are consumed (``availableNow``), and returns the resulting table. Checkpoints and
sink tables live in a fresh folder under the session's checkpoint root, or under
``work`` when given, where a rerun resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.plans.tables import read_table
from linkrank.session import scratch_dir
from linkrank.streaming import feeds, rerank


def _feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    schema = read_table(spark, tables_dir, name).schema
    # As a pattern, the path may be a single file or a folder of part files.
    return feeds.read_feed(spark, f"{tables_dir}/{{{name}.parquet}}", schema)


def stream_link_dedupe(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Distinct link rows of the feed with how often each arrived."""
    work = work or scratch_dir(spark, "stream-link-dedupe")
    feeds.run_to_end(feeds.dedupe_links(_feed(spark, tables_dir, "web_links"), f"{work}/table", f"{work}/checkpoint"))
    return feeds.deduped_link_table(spark, f"{work}/table")


def stream_in_link_counts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Per-page in-link counts and last sighting, kept current from the feed."""
    work = work or scratch_dir(spark, "stream-in-links")
    feeds.run_to_end(feeds.count_in_links(_feed(spark, tables_dir, "web_links"), f"{work}/table", f"{work}/checkpoint"))
    return feeds.in_link_table(spark, f"{work}/table")


def stream_daily_on_time_links(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Per crawl day: links that arrived on time and links that arrived late."""
    work = work or scratch_dir(spark, "stream-daily-links")
    for q in feeds.daily_links(_feed(spark, tables_dir, "web_links"), f"{work}/out", f"{work}/checkpoint"):
        feeds.run_to_end(q)
    return feeds.daily_link_table(spark, f"{work}/out")


def stream_page_url_upserts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The current URL per page from the declaration feed."""
    work = work or scratch_dir(spark, "stream-url-upserts")
    feeds.run_to_end(feeds.upsert_page_urls(_feed(spark, tables_dir, "web_nodes"), f"{work}/table", f"{work}/checkpoint"))
    return feeds.page_url_table(spark, f"{work}/table")


def stream_rerank(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The ranking refreshed after each batch of the link feed; returns the last refresh."""
    work = work or scratch_dir(spark, "stream-rerank")
    feeds.run_to_end(rerank.rerank_on_arrival(spark, _feed(spark, tables_dir, "web_links"), f"{work}/out", f"{work}/checkpoint"))
    return rerank.latest_ranking(spark, f"{work}/out")


# Reference SQL (DuckDB, tables registered as views under their names): what each
# stream's table holds once every row has been consumed, whatever the batches.

STREAM_LINK_DEDUPE_SQL = """
SELECT src, dst, anchor, seen_at, ingested_at, count(*) AS copies
FROM web_links GROUP BY ALL
"""

STREAM_IN_LINK_COUNTS_SQL = """
SELECT dst AS id, count(*) AS in_links, max(seen_at) AS last_seen FROM web_links WHERE dst IS NOT NULL GROUP BY dst
"""

STREAM_DAILY_ON_TIME_LINKS_SQL = """
SELECT (seen_at AT TIME ZONE 'UTC')::DATE AS day,
  count(*) FILTER (WHERE ingested_at <= seen_at + INTERVAL 2 HOUR) AS on_time,
  count(*) FILTER (WHERE ingested_at > seen_at + INTERVAL 2 HOUR) AS late
FROM web_links GROUP BY 1
"""

STREAM_PAGE_URL_UPSERTS_SQL = """
SELECT page_id, url, decl_seq FROM web_nodes
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY decl_seq DESC) = 1
"""
