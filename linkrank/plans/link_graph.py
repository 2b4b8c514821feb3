"""Jobs that profile the link graph, build its adjacency and initial state, keep merged
link and URL tables, and run the whole ranking job on the crawl tables.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; files a job
writes go to fresh folders under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import profile, tables
from linkrank.operators.graph import build_adjacency, collapse_edges, link_rows
from linkrank.operators.link_rank import converged_ranks, ranks_after
from linkrank.operators.ranking import current_urls
from linkrank.plans.pipeline import rank_pages
from linkrank.plans.tables import read_table
from linkrank.session import scratch_dir
from linkrank.sources.rank_state import read_rank_state, write_rank_state
from linkrank.sources.ranking_text import read_ranking_lines, write_ranking

DAMPING = 0.85


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_links")


def _nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_nodes")


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile: declared pages, links, repeats, self-links and page roles."""
    return profile.graph_summary(_links(spark, tables_dir), _nodes(spark, tables_dir))


def page_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared or linked page with its role in the link graph."""
    return profile.page_roles(_links(spark, tables_dir), _nodes(spark, tables_dir))


def in_link_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and distinct linking pages per target page."""
    return profile.in_link_counts(_links(spark, tables_dir))


def distinct_linkers_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct linking pages per target page (HyperLogLog)."""
    return profile.distinct_linkers_estimate(_links(spark, tables_dir))


def out_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many source pages have each out-degree."""
    return profile.out_degree_histogram(_links(spark, tables_dir))


def repeated_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source-target pairs seen more than once, and how many rows are exact repeats."""
    return profile.repeated_links(_links(spark, tables_dir))


def self_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages linking to themselves, how often, and the share of their out-links."""
    return profile.self_links(_links(spark, tables_dir))


def links_to_undeclared_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link targets without any page declaration."""
    return profile.links_to_undeclared_pages(_links(spark, tables_dir), _nodes(spark, tables_dir))


def link_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source page's sorted out-link list (repeats kept), degree and distinct targets."""
    return build_adjacency(link_rows(_links(spark, tables_dir)))


def initial_rank_state(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Iteration 0: rank 1.0 and the full sorted out-link list per source page.

    The state is also saved as ``<output>/ranks0`` in the text state format.
    """
    adjacency = build_adjacency(link_rows(_links(spark, tables_dir)))
    state = adjacency.select("id", F.lit(1.0).alias("rank"), "outlinks", "out_degree")
    write_rank_state(state, output or scratch_dir(spark, "initial-rank-state"), 0)
    return state


def rank_state_text_round_trip(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """State 1 written as ``ranks1`` text and read back: ``(id, rank, outlinks)``."""
    links = link_rows(_links(spark, tables_dir))
    ranks = ranks_after(spark, links, 1, DAMPING).select("id", "rank")
    adjacency = build_adjacency(links).select("id", "outlinks")
    state = ranks.join(adjacency, "id", "left").select(
        "id", "rank", F.coalesce(F.col("outlinks"), F.array().cast("array<bigint>")).alias("outlinks")
    )
    path = write_rank_state(state, output or scratch_dir(spark, "state-round-trip"), 1)
    return read_rank_state(spark, path)


def current_page_urls(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge the page declarations into the current-URL table and return it."""
    root = table or scratch_dir(spark, "current-urls")
    merged = tables.merge_current_urls(spark, root, _nodes(spark, tables_dir))
    return tables.current_urls_view(merged)


def link_observations_upsert(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge the link rows into the table of sightings per pair and return it."""
    root = table or scratch_dir(spark, "link-observations")
    return tables.merge_link_observations(spark, root, _links(spark, tables_dir))


def _urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_urls(_nodes(spark, tables_dir)).select(F.col("page_id").alias("id"), "url")


def ranking_text_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The written ranking file of the five-iteration ranks, read back as ``(place, line)``."""
    ranks = ranks_after(spark, link_rows(_links(spark, tables_dir)), 5, DAMPING).select("id", "rank")
    ranking = ranks.join(_urls(spark, tables_dir), "id", "left")
    path = write_ranking(ranking, f"{output or scratch_dir(spark, 'ranking-text')}/ranking")
    return read_ranking_lines(spark, path)


def rank_link_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The whole job on the crawl tables: d = 0.85, cap 5, threshold 0.01.

    Saves ``ranks<k>`` for every computed iteration and the sorted ``ranking`` text
    under ``output``; returns ``(id, url, rank)`` for every active page.
    """
    res = rank_pages(
        spark,
        link_rows(_links(spark, tables_dir)),
        _urls(spark, tables_dir),
        output or scratch_dir(spark, "rank-link-table"),
        damping=DAMPING,
        max_iter=5,
        min_diff=0.01,
    )
    return res.ranking


def warm_start_rerank(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Day by day, rank all links seen up to that day from the previous day's ranks.

    Each day iterates to within relative 1e-6 of that day's fixed point (new pages start
    at 1.0) and is saved under ``<output>/day=<date>``; the last day is the whole crawl.
    """
    out = output or scratch_dir(spark, "warm-start")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("seen_at") / 86400).cast("int"))
    # The link table is read once; each day adds up the counts of the days so far.
    counts = scratch_dir(spark, "links-by-day")
    collapse_edges(_links(spark, tables_dir).where(F.col("dst").isNotNull()).withColumn("day", day), ["day"]).write.parquet(counts)
    by_day = spark.read.parquet(counts)
    previous = None
    for d in [r.day for r in by_day.select("day").distinct().orderBy("day").collect()]:
        edges = by_day.where(F.col("day") <= F.lit(d)).groupBy("src", "dst").agg(F.sum("mult").alias("mult"))
        ranks = converged_ranks(spark, edges, DAMPING, 1e-6, start=previous).ranks.select("id", "rank")
        path = f"{out}/day={d.isoformat()}"
        ranks.write.parquet(path)
        previous = spark.read.schema(ranks.schema).parquet(path)
    if previous is None:
        return spark.createDataFrame([], "id bigint, rank double")
    return previous


# Reference SQL (DuckDB, tables registered as views under their names) stating what the
# jobs above return; the tests compare each job with its statement.

GRAPH_SUMMARY_SQL = """
WITH links AS (SELECT src, dst FROM web_links WHERE dst IS NOT NULL),
declared AS (SELECT DISTINCT page_id AS id FROM web_nodes),
active AS (SELECT src AS id FROM links UNION SELECT dst FROM links),
srcs AS (SELECT DISTINCT src AS id FROM links),
dsts AS (SELECT DISTINCT dst AS id FROM links)
SELECT
  (SELECT count(*) FROM declared) AS declared,
  (SELECT count(*) FROM links) AS links,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM links)) AS distinct_links,
  (SELECT count(*) FROM links WHERE src = dst) AS self_links,
  (SELECT count(*) FROM web_links WHERE dst IS NULL) AS null_targets,
  (SELECT count(*) FROM active) AS active,
  (SELECT count(*) FROM active WHERE id NOT IN (SELECT id FROM srcs)) AS dangling,
  (SELECT count(*) FROM active WHERE id NOT IN (SELECT id FROM dsts)) AS source_only,
  (SELECT count(*) FROM declared WHERE id NOT IN (SELECT id FROM active)) AS isolated,
  (SELECT count(*) FROM active WHERE id NOT IN (SELECT id FROM declared)) AS undeclared
"""

PAGE_ROLES_SQL = """
WITH links AS (SELECT src, dst FROM web_links WHERE dst IS NOT NULL),
pages AS (SELECT page_id AS id FROM web_nodes UNION SELECT src FROM links UNION SELECT dst FROM links),
outs AS (SELECT src AS id, count(*) AS n FROM links GROUP BY src),
ins AS (SELECT dst AS id, count(*) AS n FROM links GROUP BY dst)
SELECT p.id,
  CASE WHEN coalesce(i.n, 0) = 0 AND coalesce(o.n, 0) = 0 THEN 'isolated'
       WHEN coalesce(o.n, 0) = 0 THEN 'dangling'
       WHEN coalesce(i.n, 0) = 0 THEN 'source_only' ELSE 'linked' END AS role,
  coalesce(i.n, 0) AS in_links, coalesce(o.n, 0) AS out_links,
  p.id IN (SELECT page_id FROM web_nodes) AS declared
FROM pages p LEFT JOIN outs o USING (id) LEFT JOIN ins i USING (id)
"""

IN_LINK_COUNTS_SQL = """
SELECT dst AS id, count(*) AS in_links, count(DISTINCT src) AS linking_pages, bool_or(src = dst) AS self
FROM web_links WHERE dst IS NOT NULL GROUP BY dst
"""

OUT_DEGREE_HISTOGRAM_SQL = """
SELECT out_degree, count(*) AS pages, out_degree * count(*) AS links
FROM (SELECT src, count(*) AS out_degree FROM web_links WHERE dst IS NOT NULL GROUP BY src)
GROUP BY out_degree
"""

REPEATED_LINKS_SQL = """
SELECT src, dst, count(*) AS copies,
  count(*) - count(DISTINCT (anchor, seen_at, ingested_at)) AS exact_copies
FROM web_links WHERE dst IS NOT NULL GROUP BY src, dst HAVING count(*) > 1
"""

SELF_LINKS_SQL = """
SELECT src AS id, count(*) FILTER (WHERE src = dst) AS self_links, count(*) AS out_links,
  (count(*) FILTER (WHERE src = dst))::DOUBLE / count(*) AS share
FROM web_links WHERE dst IS NOT NULL GROUP BY src HAVING count(*) FILTER (WHERE src = dst) > 0
"""

LINKS_TO_UNDECLARED_PAGES_SQL = """
SELECT dst, count(*) AS links, count(DISTINCT src) AS linking_pages, min(seen_at) AS first_seen
FROM web_links WHERE dst IS NOT NULL AND dst NOT IN (SELECT page_id FROM web_nodes) GROUP BY dst
"""

LINK_ADJACENCY_SQL = """
SELECT src AS id, list_sort(list(dst)) AS outlinks, count(*) AS out_degree, count(DISTINCT dst) AS distinct_targets
FROM web_links WHERE dst IS NOT NULL GROUP BY src
"""

INITIAL_RANK_STATE_SQL = """
SELECT src AS id, 1.0::DOUBLE AS rank, list_sort(list(dst)) AS outlinks, count(*) AS out_degree
FROM web_links WHERE dst IS NOT NULL GROUP BY src
"""

CURRENT_PAGE_URLS_SQL = """
SELECT page_id, url, declared_at, versions FROM (
  SELECT page_id, url, declared_at, count(*) OVER (PARTITION BY page_id) AS versions,
         row_number() OVER (PARTITION BY page_id ORDER BY decl_seq DESC) AS rn
  FROM web_nodes) WHERE rn = 1
"""

LINK_OBSERVATIONS_UPSERT_SQL = """
SELECT src, dst, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*) AS sightings,
  count(DISTINCT (anchor, seen_at, ingested_at)) AS deliveries_distinct
FROM web_links WHERE dst IS NOT NULL GROUP BY src, dst
"""
