"""Jobs that put the ranking to use: search, link spam, duplicates, reach and load.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame. Links are the
``web_links`` rows with a resolved target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.urls import url_host
from linkrank.operators import variants
from linkrank.operators.graph import link_rows
from linkrank.operators.hubs import hubs_and_authorities as hub_scores
from linkrank.operators.link_rank import ranks_after
from linkrank.operators.ranking import current_urls
from linkrank.operators.reach import click_depths
from linkrank.operators.related import related_pages as pages_with_common_linkers
from linkrank.operators.search_index import anchor_words, write_search_index
from linkrank.plans.link_ranking import DAMPING, ITERATIONS, unrolled_ranks_sql
from linkrank.plans.tables import read_table
from linkrank.session import scratch_dir

# The crawl's main pages, which its operators vouch for.
FIRST_MAIN_PAGE, LAST_MAIN_PAGE = 2, 24
EVEN_PARTITIONS = 200


def _web_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_links")


def _urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_urls(read_table(spark, tables_dir, "web_nodes")).select(F.col("page_id").alias("id"), "url")


def _main_pages(spark: SparkSession) -> DataFrame:
    return spark.range(FIRST_MAIN_PAGE, LAST_MAIN_PAGE + 1)


def anchor_search_index(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """For every word of a link text, the pages such links point to, best-ranked first.

    The index is written to ``output``; ``search_index.pages_for_word`` reads one word of it.
    """
    links = _web_links(spark, tables_dir)
    ranks = ranks_after(spark, link_rows(links), ITERATIONS, DAMPING)
    index = write_search_index(anchor_words(links), ranks, output or scratch_dir(spark, "search-index"))
    return index.select("word", "place", "id", "rank", "linking_pages")


def click_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks from the main pages to each page, null where no path leads: ``(id, depth, declared)``."""
    links = link_rows(_web_links(spark, tables_dir))
    depths = click_depths(spark, links, _main_pages(spark))
    declared = read_table(spark, tables_dir, "web_nodes").select(F.col("page_id").alias("id"), F.lit(True).alias("declared"))
    ends = links.selectExpr("src AS id", "false AS declared").unionByName(links.selectExpr("dst AS id", "false AS declared"))
    pages = declared.unionByName(ends).groupBy("id").agg(F.max("declared").alias("declared"))
    return pages.join(depths, "id", "left").select("id", "depth", "declared")


def trusted_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's rank and the part of it that comes from the main pages."""
    return variants.trusted_ranks(spark, link_rows(_web_links(spark, tables_dir)), _main_pages(spark), DAMPING, ITERATIONS)


def rank_merged_duplicates(spark: SparkSession, tables_dir: str, mapping: str | None = None) -> DataFrame:
    """Ranks after merging pages that share one address.

    The group of every page is written to ``mapping`` as ``(id, group_id, url)``.
    """
    links = link_rows(_web_links(spark, tables_dir))
    groups = variants.page_groups(links, _urls(spark, tables_dir))
    path = mapping or scratch_dir(spark, "page-groups")
    groups.write.parquet(path)
    return variants.merged_ranks(spark, links, spark.read.schema(groups.schema).parquet(path), DAMPING, ITERATIONS).select(
        "id", "url", "pages", "rank"
    )


def hubs_and_authorities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's score as a guide to good pages and as a page that good guides link to."""
    return hub_scores(spark, link_rows(_web_links(spark, tables_dir)))


def related_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of pages that largely the same pages link to, to suggest similar pages."""
    return pages_with_common_linkers(spark, link_rows(_web_links(spark, tables_dir)))


def rank_stability_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the best 10, 100 and 1000 pages change between iterations 1 to 50."""
    return variants.top_k_stability(spark, link_rows(_web_links(spark, tables_dir)), [10, 100, 1000], DAMPING, 50)


def rank_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every linking page gives to each page's rank after five updates."""
    return variants.rank_sources(spark, link_rows(_web_links(spark, tables_dir)), DAMPING, ITERATIONS)


def host_dangling_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, the rank held by pages without out-links, which pass none of it on."""
    ranks = ranks_after(spark, link_rows(_web_links(spark, tables_dir)), ITERATIONS, DAMPING)
    pages = ranks.join(_urls(spark, tables_dir), "id", "left").withColumn("host", url_host(F.col("url")))
    sums = pages.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("out_degree") == 0).alias("dangling_pages"),
        F.sum("rank").alias("total_rank"),
        F.sum(F.expr("IF(out_degree = 0, rank, 0D)")).alias("dangling_rank"),
    )
    return sums.withColumn("share", F.expr("dangling_rank / total_rank"))


def hot_source_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages with more out-links than an even share of 200 partitions would hold."""
    links = link_rows(_web_links(spark, tables_dir))
    total = links.count()
    counts = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_links"))
    hot = counts.where(F.col("out_links") * EVEN_PARTITIONS > total)
    return hot.select(
        "id",
        "out_links",
        (F.col("out_links") / F.lit(total)).alias("share"),
        F.expr(f"(out_links * {EVEN_PARTITIONS} + {total} - 1) DIV {max(total, 1)}").alias("partitions"),
    )


# Reference SQL (DuckDB, tables registered as views under their names).

_CURRENT = "(SELECT page_id AS id, url FROM web_nodes QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY decl_seq DESC) = 1)"

ANCHOR_SEARCH_INDEX_SQL = unrolled_ranks_sql(5) + r""",
words AS (SELECT DISTINCT src, dst AS id, nfc_normalize(unnest(regexp_split_to_array(lower(replace(anchor, 'İ', 'i̇')),
  '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))) AS word
  FROM web_links WHERE dst IS NOT NULL AND anchor IS NOT NULL),
pairs AS (SELECT word, id, count(DISTINCT src) AS linking_pages FROM words WHERE word <> '' GROUP BY word, id)
SELECT word, row_number() OVER (PARTITION BY word ORDER BY round(rank, 9) DESC, id) AS place, id, rank, linking_pages
FROM pairs JOIN r5 USING (id)
"""

CLICK_DEPTH_SQL = """
WITH RECURSIVE links AS (SELECT DISTINCT src, dst FROM web_links WHERE dst IS NOT NULL),
reach(id, depth) USING KEY (id) AS (
  SELECT range AS id, 0 AS depth FROM range(2, 25)
  UNION
  SELECT l.dst, min(r.depth) + 1 FROM reach r JOIN links l ON l.src = r.id
  WHERE l.dst NOT IN (SELECT id FROM recurring.reach) GROUP BY l.dst),
pages AS (SELECT page_id AS id FROM web_nodes UNION SELECT src FROM links UNION SELECT dst FROM links)
SELECT p.id, r.depth::INT AS depth, p.id IN (SELECT page_id FROM web_nodes) AS declared
FROM pages p LEFT JOIN reach r USING (id)
"""

TRUSTED_RANK_SQL = (
    unrolled_ranks_sql(5)
    + ",\nt0 AS (SELECT id, (id BETWEEN 2 AND 24)::INT::DOUBLE AS trust FROM active)"
    + "".join(
        f",\nt{k} AS MATERIALIZED (SELECT a.id, (1 - 0.85::DOUBLE) * (a.id BETWEEN 2 AND 24)::INT + 0.85::DOUBLE * coalesce(c.inflow, 0) AS trust"
        f" FROM active a LEFT JOIN (SELECT l.dst, sum(p.trust / g.od) AS inflow FROM links l JOIN deg g USING (src)"
        f" JOIN t{k - 1} p ON p.id = l.src GROUP BY l.dst) c ON c.dst = a.id)"
        for k in range(1, 6)
    )
    + "\nSELECT id, rank, trust, trust / rank AS share FROM r5 JOIN t5 USING (id)"
)

RANK_MERGED_DUPLICATES_SQL = f"""
WITH act AS (SELECT src AS id FROM web_links WHERE dst IS NOT NULL UNION SELECT dst FROM web_links WHERE dst IS NOT NULL),
addr AS (SELECT a.id, CASE WHEN contains(string_split(u.url, ' ')[1], '://') THEN string_split(u.url, ' ')[1] END AS url
         FROM act a LEFT JOIN {_CURRENT} u USING (id)),
grp AS MATERIALIZED (SELECT id, url, CASE WHEN url IS NULL THEN id ELSE min(id) OVER (PARTITION BY url) END AS g FROM addr),
merged AS (SELECT s.g AS src, d.g AS dst FROM web_links w JOIN grp s ON s.id = w.src JOIN grp d ON d.id = w.dst),
{unrolled_ranks_sql(5, links="merged")[len("WITH "):]}
SELECT g AS id, any_value(url) AS url, count(*) AS pages, any_value(rank) AS rank FROM grp JOIN r5 ON r5.id = grp.g GROUP BY g
"""

RANK_STABILITY_TOP_K_SQL = (
    unrolled_ranks_sql(50)
    + ",\nbest AS (SELECT iteration, id, row_number() OVER (PARTITION BY iteration ORDER BY round(rank, 9) DESC, id) AS place FROM ("
    + " UNION ALL ".join(f"SELECT {k} AS iteration, id, rank FROM r{k}" for k in range(1, 51))
    + """)),
top AS (SELECT k, iteration, id, place FROM best, (VALUES (10), (100), (1000)) v(k) WHERE place <= k),
cmp AS (SELECT a.k, a.iteration, count(*) AS pages, count(b.id) AS overlap, count(*) FILTER (WHERE a.place = b.place) AS same_place
        FROM top a LEFT JOIN top b ON b.k = a.k AND b.id = a.id AND b.iteration = a.iteration - 1
        WHERE a.iteration > 1 GROUP BY ALL)
SELECT *, bool_and(overlap = pages) OVER (PARTITION BY k ORDER BY iteration DESC) AS stable FROM cmp"""
)

RANK_SOURCES_SQL = unrolled_ranks_sql(5) + """
SELECT l.dst AS id, l.src, l.links, 0.85 * l.links * r4.rank / deg.od AS given, 0.85 * l.links * r4.rank / deg.od / r5.rank AS share
FROM (SELECT src, dst, count(*) AS links FROM links GROUP BY src, dst) l JOIN deg USING (src) JOIN r4 ON r4.id = l.src JOIN r5 ON r5.id = l.dst
"""

HOST_DANGLING_MASS_SQL = unrolled_ranks_sql(5) + f""",
h AS (SELECT rank, r5.id NOT IN (SELECT src FROM deg) AS dangling, CASE WHEN strpos(lower(trim(url)), '://') > 0 THEN
      regexp_replace(regexp_extract(lower(trim(url)), '://([^/?#]*)', 1), ':[0-9]*$', '') END AS host FROM r5 LEFT JOIN {_CURRENT} u USING (id))
SELECT host, count(*) AS pages, count(*) FILTER (WHERE dangling) AS dangling_pages, sum(rank) AS total_rank,
  coalesce(sum(rank) FILTER (WHERE dangling), 0) AS dangling_rank, coalesce(sum(rank) FILTER (WHERE dangling), 0) / sum(rank) AS share
FROM h GROUP BY host
"""

RELATED_PAGES_SQL = """
WITH l AS (SELECT DISTINCT src, dst FROM web_links WHERE dst IS NOT NULL), s AS (SELECT dst, count(*) AS n FROM l GROUP BY dst),
c AS (SELECT a.dst AS id, b.dst AS related_id, count(*) AS common FROM l a JOIN l b ON a.src = b.src AND a.dst < b.dst GROUP BY ALL)
SELECT id, related_id, common, common / (x.n + y.n - common)::DOUBLE AS similarity
FROM c JOIN s x ON x.dst = id JOIN s y ON y.dst = related_id WHERE common >= 3 AND 2 * common >= x.n + y.n - common
"""

HOT_SOURCE_REPORT_SQL = """
WITH l AS (SELECT src FROM web_links WHERE dst IS NOT NULL), t AS (SELECT count(*) AS n FROM l)
SELECT src AS id, count(*) AS out_links, count(*) / any_value(n)::DOUBLE AS share,
  ceil(count(*) * 200 / any_value(n)::DOUBLE)::BIGINT AS partitions
FROM l, t GROUP BY src HAVING count(*) * 200 > any_value(n)
"""

HUBS_AND_AUTHORITIES_SQL = (
    """WITH edges AS MATERIALIZED (SELECT src, dst, count(*) AS n FROM web_links WHERE dst IS NOT NULL GROUP BY src, dst),
h0 AS (SELECT DISTINCT src AS id, 1.0::DOUBLE AS s FROM edges)"""
    + "".join(
        f""",
a{k} AS MATERIALIZED (SELECT dst AS id, sum(n * s) AS s FROM edges JOIN h{k - 1} ON id = src GROUP BY dst),
g{k} AS MATERIALIZED (SELECT src AS id, sum(n * s) AS s FROM edges JOIN a{k} ON id = dst GROUP BY src),
h{k} AS MATERIALIZED (SELECT id, s / (SELECT sqrt(sum(s * s)) FROM g{k}) AS s FROM g{k})"""
        for k in range(1, 21)
    )
    + """
SELECT id, coalesce(h20.s, 0) AS hub, coalesce(a20.s / (SELECT sqrt(sum(s * s)) FROM a20), 0) AS authority FROM h20 FULL JOIN a20 USING (id)
"""
)
