"""Ranking jobs over the crawl's link table (``web_links``) and page declarations (``web_nodes``).

Every function takes ``(spark, tables_dir)`` and returns a DataFrame. Links are the
``web_links`` rows with a resolved target; every row counts, repeats and self-links
included. Ranks are never normalised and pages without out-links pass nothing on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import hosts, ranking
from linkrank.operators.graph import collapse_edges, link_rows
from linkrank.operators.iterate import run_rank_loop
from linkrank.operators.ordering import with_place
from linkrank.operators.link_rank import fixed_point_ranks, rank_links, ranks_after
from linkrank.plans.tables import read_table
from linkrank.session import scratch_dir

DAMPING = 0.85
ITERATIONS = 5
THRESHOLD = 0.01


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return link_rows(read_table(spark, tables_dir, "web_links"))


def _urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, url)``: the current URL of every declared page."""
    return ranking.current_urls(read_table(spark, tables_dir, "web_nodes")).select(
        F.col("page_id").alias("id"), "url"
    )


def five_iteration_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, rank)`` after exactly five updates at d = 0.85."""
    return ranks_after(spark, _links(spark, tables_dir), ITERATIONS, DAMPING).select("id", "rank")


def rank_five_iterations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks of all active pages after exactly five damped updates, no early stop."""
    return five_iteration_ranks(spark, tables_dir)


def rank_until_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks at the first iteration whose total change is below 0.01 (cap 50)."""
    res = rank_links(spark, _links(spark, tables_dir), DAMPING, 50, THRESHOLD)
    return res.ranks.select("id", "rank", F.col("iteration").cast("int"))


def convergence_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(iteration, delta)`` for every update the loop runs (cap 5, threshold 0.01)."""
    return rank_links(spark, _links(spark, tables_dir), DAMPING, ITERATIONS, THRESHOLD).trace


def stop_iteration_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each threshold, the iteration the loop would stop at (cap 50) and its delta.

    One loop serves all thresholds: it runs until the smallest one is met, because the
    first ``k`` with ``delta_k < theta`` can only come earlier for a larger ``theta``.
    """
    thetas = [1000.0, 100.0, 10.0, 1.0, 0.1, 0.01]
    cap = 50
    trace = rank_links(spark, _links(spark, tables_dir), DAMPING, cap, min(thetas)).trace
    grid = F.explode(F.array(*[F.lit(t) for t in thetas])).alias("theta")
    stops = (
        trace.select(grid, "iteration", "delta")
        .where((F.col("delta") < F.col("theta")) | (F.col("iteration") == cap))
        .groupBy("theta")
        .agg(F.min_by(F.struct("iteration", "delta"), F.col("iteration")).alias("s"))
    )
    return stops.select("theta", F.col("s.iteration").cast("int").alias("iteration"), F.col("s.delta").alias("delta"))


def rank_fixed_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks at the fixed point of the damped update, each within relative 1e-6."""
    return fixed_point_ranks(spark, _links(spark, tables_dir), DAMPING, 1e-6).ranks.select("id", "rank")


def rank_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of the five-iteration ranks (rank error at most 1e-4 * n)."""
    qs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    ranks = five_iteration_ranks(spark, tables_dir)
    values = ranks.agg(F.percentile_approx("rank", qs, 10_000).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))
    return values.select(F.explode(pairs).alias("p")).select("p.q", "p.value")


def damping_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after five updates for d in {0.5, 0.85, 0.95}, with places per damping.

    The three runs share one loop: the state is keyed by ``(damping, id)`` and every
    edge scan serves all three.
    """
    runs = spark.createDataFrame(
        [(d, ITERATIONS, 0.0) for d in (0.5, 0.85, 0.95)], "damping double, max_iter int, min_diff double"
    )
    res = run_rank_loop(
        spark,
        collapse_edges(_links(spark, tables_dir)),
        damping="damping",
        keys=["damping"],
        runs=runs,
        steps_per_write=ITERATIONS,
    )
    ranks = res.ranks.select("damping", "id", "rank")
    return with_place(ranks, ranking.rank_order(), keys=["damping"])


def rank_mass_by_iteration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per iteration 0..5: pages holding rank, total rank and rank held by dangling pages."""
    out = scratch_dir(spark, "rank-mass")

    def record(step: int, state: DataFrame) -> None:
        state.agg(
            F.lit(step).alias("iteration"),
            F.count(F.lit(1)).alias("pages"),
            F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total_rank"),
            F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))), F.lit(0.0)).alias("dangling_rank"),
        ).write.mode("append").parquet(out)

    rank_links(spark, _links(spark, tables_dir), DAMPING, ITERATIONS, 0.0, on_state=record)
    return spark.read.parquet(out).select(F.col("iteration").cast("int"), "pages", "total_rank", "dangling_rank")


def ranked_pages_with_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-iteration ranks with each page's current URL; pages without one keep a null."""
    ranks = five_iteration_ranks(spark, tables_dir)
    return ranking.attach_urls(ranks, _urls(spark, tables_dir), on_missing="null").select("id", "url", "rank")


def ranked_pages_with_urls_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`ranked_pages_with_urls`, but fails naming a ranked page without a URL."""
    ranks = five_iteration_ranks(spark, tables_dir)
    return ranking.attach_urls(ranks, _urls(spark, tables_dir), on_missing="error").select("id", "url", "rank")


def unresolved_ranked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active pages without a usable URL: ``(id, cause, in_links, out_links)``."""
    links = _links(spark, tables_dir)
    sides = links.select(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")).unionByName(
        links.select(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i"))
    )
    counts = sides.groupBy("id").agg(
        F.sum("i").cast("long").alias("in_links"), F.sum("o").cast("long").alias("out_links")
    )
    urls = _urls(spark, tables_dir).withColumn("declared", F.lit(True))
    joined = counts.join(urls, "id", "left")
    cause = F.when(F.col("declared").isNull(), "undeclared").when(F.col("url").isNull(), "null_url")
    return joined.select("id", cause.alias("cause"), "in_links", "out_links").where(F.col("cause").isNotNull())


def top_ranked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best pages after five updates, with URLs: ``(place, id, url, rank)``."""
    top = ranking.top_pages(five_iteration_ranks(spark, tables_dir), 10)
    return ranking.attach_urls(top, _urls(spark, tables_dir), on_missing="null").select("place", "id", "url", "rank")


def sorted_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ranked page with its place in descending rank order (ties by id)."""
    ranked = ranked_pages_with_urls(spark, tables_dir)
    return ranking.sort_ranking(ranked).select("place", "id", "url", "rank")


def rank_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web host: pages, total rank, best rank and best page after five updates."""
    return hosts.rank_by_host(ranked_pages_with_urls(spark, tables_dir))


def top_pages_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best pages of every web host after five updates."""
    return hosts.top_pages_per_host(ranked_pages_with_urls(spark, tables_dir), 3)


def top_pages_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best pages with URL, host, in-links, linking pages and out-links.

    The link facts are computed only for the ten pages: the link rows are semi-joined
    with the (ten-row) top list before aggregating.
    """
    top = top_ranked_pages(spark, tables_dir)
    links = _links(spark, tables_dir)
    top_ids = top.select("id")
    ins = links.join(F.broadcast(top_ids.withColumnRenamed("id", "dst")), "dst", "left_semi").groupBy(
        F.col("dst").alias("id")
    ).agg(F.count(F.lit(1)).alias("in_links"), F.count_distinct("src").alias("linking_pages"))
    outs = links.join(F.broadcast(top_ids.withColumnRenamed("id", "src")), "src", "left_semi").groupBy(
        F.col("src").alias("id")
    ).agg(F.count(F.lit(1)).alias("out_links"))
    out = top.join(ins, "id", "left").join(outs, "id", "left")
    return out.select(
        "place",
        "id",
        "url",
        hosts.url_host(F.col("url")).alias("host"),
        "rank",
        F.coalesce(F.col("in_links"), F.lit(0)).cast("long").alias("in_links"),
        F.coalesce(F.col("linking_pages"), F.lit(0)).cast("long").alias("linking_pages"),
        F.coalesce(F.col("out_links"), F.lit(0)).cast("long").alias("out_links"),
    )


def host_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host-to-host link counts over links whose two ends have a host."""
    return hosts.host_links(read_table(spark, tables_dir, "web_links"), _urls(spark, tables_dir))


def host_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank web hosts with the damped update on the host link graph (five updates)."""
    host_edges = host_links(spark, tables_dir).select(
        F.col("src_host").alias("src"), F.col("dst_host").alias("dst"), F.col("links").alias("mult")
    )
    res = run_rank_loop(
        spark, host_edges, damping=DAMPING, max_iter=ITERATIONS, min_diff=0.0, steps_per_write=ITERATIONS
    )
    return res.ranks.select(F.col("id").alias("host"), "rank")


MID_MONTH = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def rank_growth_mid_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-iteration ranks on links seen before 2026-03-16 UTC against all links."""
    web_links = read_table(spark, tables_dir, "web_links")
    cutoff = F.timestamp_seconds(F.lit(int(MID_MONTH.timestamp())))
    early = link_rows(web_links.where(F.col("seen_at") < cutoff))
    before = ranks_after(spark, early, ITERATIONS, DAMPING).select("id", F.col("rank").alias("rank_before"))
    after = ranks_after(spark, link_rows(web_links), ITERATIONS, DAMPING).select("id", F.col("rank").alias("rank_after"))
    return after.join(before, "id", "left").select(
        "id", "rank_before", "rank_after", (F.col("rank_after") - F.col("rank_before")).alias("change")
    )


# Reference SQL (DuckDB, tables registered as views under their names). The iteration
# is unrolled: r<k> is the rank vector after k updates and d<k> its total change.


def unrolled_ranks_sql(iterations: int, damping: float = DAMPING, links: str = "web_links") -> str:
    """CTEs ``links, deg, active, r0..r<n>, d1..d<n>`` of the damped update, unrolled."""
    base = f"(1 - {damping!r}::DOUBLE)"
    ctes = [
        f"links AS (SELECT src, dst FROM {links} WHERE dst IS NOT NULL)",
        "deg AS MATERIALIZED (SELECT src, count(*) AS od FROM links GROUP BY src)",
        "active AS MATERIALIZED (SELECT src AS id FROM links UNION SELECT dst FROM links)",
        "r0 AS MATERIALIZED (SELECT src AS id, 1.0::DOUBLE AS rank FROM deg)",
    ]
    for k in range(1, iterations + 1):
        ctes.append(
            f"r{k} AS MATERIALIZED (SELECT a.id, {base} + {damping!r}::DOUBLE * coalesce(c.inflow, 0) AS rank "
            f"FROM active a LEFT JOIN (SELECT l.dst, sum(p.rank / g.od) AS inflow FROM links l "
            f"JOIN deg g USING (src) JOIN r{k - 1} p ON p.id = l.src GROUP BY l.dst) c ON c.dst = a.id)"
        )
        ctes.append(
            f"d{k} AS (SELECT {k} AS iteration, coalesce(sum(abs(n.rank - coalesce(o.rank, 0))), 0)::DOUBLE AS delta "
            f"FROM r{k} n LEFT JOIN r{k - 1} o USING (id))"
        )
    return "WITH " + ",\n".join(ctes)


def _deltas(iterations: int) -> str:
    return " UNION ALL ".join(f"SELECT * FROM d{k}" for k in range(1, iterations + 1))


def _stop(iterations: int, threshold: float) -> str:
    return f"(SELECT coalesce(min(iteration), {iterations}) FROM ({_deltas(iterations)}) WHERE delta < {threshold!r})"


_URLS = """(SELECT page_id AS id, url FROM web_nodes QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY decl_seq DESC) = 1)"""

RANK_FIVE_ITERATIONS_SQL = unrolled_ranks_sql(5) + "\nSELECT id, rank FROM r5"

CONVERGENCE_TRACE_SQL = (
    unrolled_ranks_sql(5) + f"\nSELECT iteration::INT AS iteration, delta FROM ({_deltas(5)}) WHERE iteration <= {_stop(5, 0.01)}"
)

RANK_UNTIL_THRESHOLD_SQL = (
    unrolled_ranks_sql(50)
    + "\nSELECT id, rank, iteration::INT AS iteration FROM ("
    + " UNION ALL ".join(f"SELECT {k} AS iteration, id, rank FROM r{k}" for k in range(1, 51))
    + f") WHERE iteration = {_stop(50, 0.01)}"
)

STOP_ITERATION_BY_THRESHOLD_SQL = (
    unrolled_ranks_sql(50)
    + f",\nt AS (SELECT * FROM ({_deltas(50)}))"
    + "\nSELECT theta, coalesce(min(iteration) FILTER (WHERE delta < theta), 50)::INT AS iteration,"
    + " arg_min(delta, iteration) FILTER (WHERE delta < theta OR iteration = 50) AS delta"
    + " FROM t, (VALUES (1000.0::DOUBLE), (100.0), (10.0), (1.0), (0.1), (0.01)) v(theta) GROUP BY theta"
)

RANK_MASS_BY_ITERATION_SQL = (
    unrolled_ranks_sql(5)
    + "\nSELECT iteration::INT AS iteration, count(*) AS pages, sum(rank) AS total_rank,"
    + " coalesce(sum(rank) FILTER (WHERE id NOT IN (SELECT src FROM deg)), 0) AS dangling_rank FROM ("
    + " UNION ALL ".join(f"SELECT {k} AS iteration, id, rank FROM r{k}" for k in range(0, 6))
    + ") GROUP BY iteration"
)

RANKED_PAGES_WITH_URLS_SQL = (
    unrolled_ranks_sql(5) + f"\nSELECT r5.id, u.url, r5.rank FROM r5 LEFT JOIN {_URLS} u USING (id)"
)

TOP_RANKED_PAGES_SQL = (
    unrolled_ranks_sql(5)
    + f"\nSELECT (row_number() OVER (ORDER BY r5.rank DESC, r5.id))::INT AS place, r5.id, u.url, r5.rank"
    + f" FROM r5 LEFT JOIN {_URLS} u USING (id) ORDER BY r5.rank DESC, r5.id LIMIT 10"
)

SORTED_RANKING_SQL = (
    unrolled_ranks_sql(5)
    + f"\nSELECT row_number() OVER (ORDER BY r5.rank DESC, r5.id) AS place, r5.id, u.url, r5.rank"
    + f" FROM r5 LEFT JOIN {_URLS} u USING (id)"
)

UNRESOLVED_RANKED_PAGES_SQL = f"""
WITH links AS (SELECT src, dst FROM web_links WHERE dst IS NOT NULL),
active AS (SELECT src AS id FROM links UNION SELECT dst FROM links),
cur AS (SELECT page_id AS id, url FROM web_nodes QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY decl_seq DESC) = 1)
SELECT a.id, CASE WHEN c.id IS NULL THEN 'undeclared' ELSE 'null_url' END AS cause,
  (SELECT count(*) FROM links l WHERE l.dst = a.id) AS in_links,
  (SELECT count(*) FROM links l WHERE l.src = a.id) AS out_links
FROM active a LEFT JOIN cur c USING (id) WHERE c.url IS NULL
"""

_HOST = (
    "CASE WHEN strpos(lower(trim(url)), '://') > 0 THEN regexp_replace("
    "regexp_extract(lower(trim(url)), '://([^/?#]*)', 1), ':[0-9]*$', '') END"
)

RANK_BY_HOST_SQL = (
    unrolled_ranks_sql(5)
    + f",\nh AS (SELECT r5.id, r5.rank, {_HOST} AS host FROM r5 LEFT JOIN {_URLS} u USING (id))"
    + "\nSELECT host, count(*) AS pages, sum(rank) AS total_rank, max(rank) AS best_rank,"
    + " arg_min(id, (-rank, id)) AS best_page FROM h GROUP BY host"
)

TOP_PAGES_PER_HOST_SQL = (
    unrolled_ranks_sql(5)
    + f",\nh AS (SELECT r5.id, u.url, r5.rank, {_HOST} AS host FROM r5 LEFT JOIN {_URLS} u USING (id))"
    + "\nSELECT host, place::INT AS place, id, url, rank FROM (SELECT *, row_number() OVER"
    + " (PARTITION BY host ORDER BY rank DESC, id) AS place FROM h WHERE host IS NOT NULL) WHERE place <= 3"
)

HOST_LINKS_SQL = f"""
WITH hosts AS (SELECT id, {_HOST} AS host FROM {_URLS} u),
l AS (SELECT s.host AS src_host, d.host AS dst_host, w.src, w.dst FROM web_links w
      JOIN hosts s ON s.id = w.src JOIN hosts d ON d.id = w.dst
      WHERE w.dst IS NOT NULL AND s.host IS NOT NULL AND d.host IS NOT NULL)
SELECT src_host, dst_host, count(*) AS links, count(DISTINCT (src, dst)) AS distinct_pairs FROM l GROUP BY 1, 2
"""

DAMPING_SWEEP_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({unrolled_ranks_sql(5, d)} SELECT {d!r}::DOUBLE AS damping, id, rank,"
    f" row_number() OVER (ORDER BY rank DESC, id) AS place FROM r5)"
    for d in (0.5, 0.85, 0.95)
)
