"""Every job against its reference SQL, on the shared tables and on the odd copy."""

from __future__ import annotations

import os

import pytest

from linkrank.plans import link_graph, link_ranking, link_streams
from sql_oracle import compare

RANKING = [
    ("rank_five_iterations", link_ranking.rank_five_iterations, link_ranking.RANK_FIVE_ITERATIONS_SQL),
    ("convergence_trace", link_ranking.convergence_trace, link_ranking.CONVERGENCE_TRACE_SQL),
    ("rank_until_threshold", link_ranking.rank_until_threshold, link_ranking.RANK_UNTIL_THRESHOLD_SQL),
    ("stop_iteration_by_threshold", link_ranking.stop_iteration_by_threshold, link_ranking.STOP_ITERATION_BY_THRESHOLD_SQL),
    ("rank_mass_by_iteration", link_ranking.rank_mass_by_iteration, link_ranking.RANK_MASS_BY_ITERATION_SQL),
    ("ranked_pages_with_urls", link_ranking.ranked_pages_with_urls, link_ranking.RANKED_PAGES_WITH_URLS_SQL),
    ("top_ranked_pages", link_ranking.top_ranked_pages, link_ranking.TOP_RANKED_PAGES_SQL),
    ("sorted_ranking", link_ranking.sorted_ranking, link_ranking.SORTED_RANKING_SQL),
    ("rank_by_host", link_ranking.rank_by_host, link_ranking.RANK_BY_HOST_SQL),
    ("top_pages_per_host", link_ranking.top_pages_per_host, link_ranking.TOP_PAGES_PER_HOST_SQL),
    ("damping_sweep", link_ranking.damping_sweep, link_ranking.DAMPING_SWEEP_SQL),
    ("stream_rerank", link_streams.stream_rerank, link_ranking.RANK_FIVE_ITERATIONS_SQL),
]


def _dir(root: str, name: str) -> str:
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.mark.parametrize("name,job,sql", RANKING, ids=[r[0] for r in RANKING])
def test_ranking_job_matches_sql(spark, tables_root, name, job, sql):
    tables = _dir(tables_root, "sf0.001")
    assert compare(job(spark, tables), sql, tables) == []


def test_odd_tables_rank_like_sql(spark, tables_root):
    tables = _dir(tables_root, "odd")
    got = link_ranking.rank_five_iterations(spark, tables)
    assert compare(got, link_ranking.RANK_FIVE_ITERATIONS_SQL, tables) == []
