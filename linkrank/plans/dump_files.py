"""Jobs over a folder of sectioned graph text files (crawl dumps).

Each function takes ``(spark, root)``, where ``root`` holds the files (searched
recursively); ``dump_file`` is a file's path relative to ``root``. Results never depend
on how the files are split for reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.graph import collapse_edges
from linkrank.operators import saved_state
from linkrank.operators.iterate import run_rank_loop
from linkrank.operators.ranking import attach_urls
from linkrank.plans.pipeline import rank_pages
from linkrank.session import path_exists, scratch_dir
from linkrank.sources import graph_text
from linkrank.sources.ranking_text import write_ranking

DAMPING = 0.85
ITERATIONS = 5
THRESHOLD = 0.01


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return graph_text.read_graph_lines(spark, root)


def _as_dump(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("file", "dump_file")


def dump_headers(spark: SparkSession, root: str) -> DataFrame:
    """Declared node and edge counts of every file, from its own line 0."""
    return _as_dump(graph_text.read_graph_header(_lines(spark, root)))


def dump_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Node lines of every file: ``(dump_file, line_no, id, url)``, repeats kept."""
    return _as_dump(graph_text.read_nodes(_lines(spark, root)))


def dump_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edge lines of all well-formed files: ``(dump_file, line_no, src, dst)``."""
    lines = _lines(spark, root)
    kept = lines.join(graph_text.well_formed_files(lines), "file", "left_semi")
    return _as_dump(graph_text.read_edges(kept))


def dump_edges_strict(spark: SparkSession, root: str) -> DataFrame:
    """Edge lines of every file; fails naming file and line at a malformed edge line."""
    return _as_dump(graph_text.read_edges(_lines(spark, root), strict=True))


def dump_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """One URL per id from all node lines (the greatest (file, line) wins), with counts."""
    nodes = graph_text.read_nodes(_lines(spark, root))
    return nodes.groupBy("id").agg(
        F.max_by("url", F.struct("file", "line_no")).alias("url"),
        F.count_distinct("file").alias("files"),
        F.count(F.lit(1)).alias("declarations"),
    )


def check_graph_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Per file: declared against found counts, ignored lines and first malformed line."""
    return _as_dump(graph_text.check_graph_files(_lines(spark, root)))


def quarantine_dump_lines(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Every malformed header, node or edge line with its reason.

    The rejected lines are also written as Parquet to ``quarantine`` (a fresh folder
    under the checkpoint root by default); the returned rows are read back from there.
    """
    bad = _as_dump(graph_text.quarantine_lines(_lines(spark, root)))
    target = quarantine or scratch_dir(spark, "quarantine-dump-lines")
    bad.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def _kept_lines(lines: DataFrame) -> DataFrame:
    return lines.join(graph_text.well_formed_files(lines), "file", "left_semi")


def rank_dump_files(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The whole job on dump files: well-formed files' edges pooled and ranked, URLs from
    their node lines, states and the sorted ranking written under ``output``.

    Malformed files are set aside whole and listed, with their first bad line, as
    Parquet in ``<output>/quarantine``.
    """
    output = output or scratch_dir(spark, "rank-dump-files")
    lines = _lines(spark, root)
    checks = graph_text.check_graph_files(lines)
    checks.where(~F.col("ok")).select(F.col("file").alias("dump_file"), "first_bad_line").write.parquet(
        f"{output}/quarantine"
    )
    kept = _kept_lines(lines)
    links = graph_text.read_edges(kept).select("src", "dst")
    urls = graph_text.latest_node_urls(graph_text.read_nodes(kept))
    res = rank_pages(spark, links, urls, output, DAMPING, ITERATIONS, THRESHOLD)
    return res.ranking


def rank_submitted_runs(
    spark: SparkSession, root: str, rank_runs: DataFrame, urls: DataFrame, output: str, overwrite: bool = False
) -> DataFrame:
    """Rank the pooled links of all well-formed files once per submitted run.

    ``rank_runs`` gives each run's ``damping``, ``max_iter`` and ``min_diff``; ``urls`` ``(id, url)`` is a
    source of its own, node lines are not used. Returns ``(run_id, id, url, rank, iteration)``.

    Under ``output``: ``<run_id>/ranking`` with lines ``rank<TAB>url`` in descending order,
    ``<run_id>/trace`` with the total change of each iteration, and a fresh folder in ``reports`` with the
    runs refused for their settings and the files set aside, each with the reason. A run's output must not
    exist unless ``overwrite`` is set, which replaces that run's folders only. All this is checked before
    anything is ranked.
    """
    settings = saved_state.valid_run_settings(rank_runs)
    # Run names and settings are configuration, a handful of rows.
    names = sorted(r.run_id for r in settings.select("run_id").collect())
    for name in names:
        if "/" in name or name in ("", ".", "..", "reports"):
            raise ValueError(f"{name!r} cannot name a folder")
        if not overwrite and path_exists(spark, f"{output}/{name}"):
            raise FileExistsError(f"{output}/{name} exists; pass overwrite=True to replace it")
    lines = _lines(spark, root)
    report = f"{output}/reports/{uuid.uuid4().hex[:12]}"
    saved_state.valid_runs(rank_runs).where("NOT valid").select("run_id", "reason").write.parquet(f"{report}/refused-runs")
    graph_text.check_graph_files(lines).where("NOT ok").select("file", "first_bad_line").write.parquet(f"{report}/bad-files")
    res = run_rank_loop(
        spark,
        collapse_edges(graph_text.union_graph_files(lines)),
        damping="damping",
        keys=["damping"],
        runs=settings.select("run_id", "damping", "max_iter", "min_diff"),
    )
    ranking = attach_urls(res.ranks.select("run_id", "id", "rank", "iteration"), urls)
    mode = "overwrite" if overwrite else "errorifexists"
    for name in names:
        write_ranking(ranking.where(F.col("run_id") == name), f"{output}/{name}/ranking", mode)
        res.trace.where(F.col("run_id") == name).select("iteration", "delta").write.mode(mode).parquet(f"{output}/{name}/trace")
    return ranking.select("run_id", "id", "url", "rank", F.col("iteration").cast("int"))


def rank_each_dump_file(spark: SparkSession, root: str) -> DataFrame:
    """Rank every well-formed file as its own graph: ``(dump_file, id, url, rank, iteration)``.

    All files share one loop keyed by file; each file stops on its own threshold.
    """
    kept = _kept_lines(_lines(spark, root))
    edges = collapse_edges(graph_text.read_edges(kept), keys=["file"])
    res = run_rank_loop(
        spark,
        edges,
        damping=DAMPING,
        max_iter=ITERATIONS,
        min_diff=THRESHOLD,
        keys=["file"],
        edge_keys=["file"],
    )
    urls = graph_text.latest_node_urls(graph_text.read_nodes(kept), keys=("file",))
    ranked = res.ranks.join(urls, ["file", "id"], "left")
    return ranked.select(
        F.col("file").alias("dump_file"), "id", "url", "rank", F.col("iteration").cast("int")
    )
