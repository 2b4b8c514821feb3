"""Golden values of the damped update on small hand-made graphs (exact fractions)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rank_helpers import as_dict, links_df
from linkrank.operators.graph import collapse_edges, initial_state
from linkrank.operators.iterate import chunk_graph, rank_update, run_rank_loop
from linkrank.operators.link_rank import rank_links
from linkrank.operators.step import rank_step, rank_delta

SAMPLE = [(1, 2), (1, 3), (2, 1), (2, 4), (3, 2), (5, 2), (5, 3), (5, 4), (5, 1)]
SAMPLE_RANKS = {
    1: {1: 0.7875, 2: 1.6375, 3: 0.7875, 4: 0.7875, 5: 0.15},
    2: {1: 0.8778125, 2: 1.1859375, 3: 0.5165625, 4: 0.8778125, 5: 0.15},
    5: {1: 0.583536274, 2: 0.841091919, 3: 0.438717358, 4: 0.583536274, 5: 0.15},
}
SAMPLE_DELTAS = [2.7, 0.903125, 0.614125, 0.293628516, 0.180255283]


def close(a, b, tol=1e-8):
    return abs(a - b) <= tol


@pytest.mark.parametrize("k", [1, 2, 5])
def test_sample_ranks(spark, k):
    ranks = as_dict(rank_links(spark, links_df(spark, SAMPLE), 0.85, k, 0.0).ranks)
    assert set(ranks) == {1, 2, 3, 4, 5}
    for page, want in SAMPLE_RANKS[k].items():
        assert close(ranks[page], want, 1e-8), (k, page, ranks[page], want)


def test_sample_trace_and_iteration_zero(spark):
    res = rank_links(spark, links_df(spark, SAMPLE), 0.85, 5, 0.0)
    deltas = [r.delta for r in res.trace.orderBy("iteration").collect()]
    assert all(close(a, b, 1e-8) for a, b in zip(deltas, SAMPLE_DELTAS))
    zero = rank_links(spark, links_df(spark, SAMPLE), 0.85, 0, 0.01)
    assert as_dict(zero.ranks) == {1: 1.0, 2: 1.0, 3: 1.0, 5: 1.0}
    assert zero.trace.count() == 0


@pytest.mark.parametrize("theta,stop", [(0.5, 4), (0.1, 7), (0.01, 12), (0.001, 18)])
def test_sample_threshold_stops(spark, theta, stop):
    res = rank_links(spark, links_df(spark, SAMPLE), 0.85, 100, theta)
    assert res.steps == stop
    assert {r.iteration for r in res.ranks.collect()} == {stop}


def test_damping_extremes(spark):
    assert as_dict(rank_links(spark, links_df(spark, SAMPLE), 0.0, 1, 0.0).ranks) == {i: 1.0 for i in range(1, 6)}
    ones = as_dict(rank_links(spark, links_df(spark, SAMPLE), 1.0, 1, 0.0).ranks)
    assert ones == {1: 0.75, 2: 1.75, 3: 0.75, 4: 0.75, 5: 0.0}


def test_early_stop_cycle(spark):
    res = rank_links(spark, links_df(spark, [(1, 2), (2, 3), (3, 1)]), 0.85, 5, 0.01)
    assert res.steps == 1
    assert [tuple(r) for r in res.trace.collect()] == [(1, 0.0)]
    assert as_dict(res.ranks) == {1: 1.0, 2: 1.0, 3: 1.0}


def test_chain_dangling_and_source_only(spark):
    res = rank_links(spark, links_df(spark, [(1, 2), (2, 3)]), 0.85, 5, 0.01)
    deltas = [r.delta for r in res.trace.orderBy("iteration").collect()]
    assert all(close(a, b) for a, b in zip(deltas, [1.85, 0.7225, 0.614125, 0.0]))
    ranks = as_dict(res.ranks)
    for page, want in {1: 0.15, 2: 0.2775, 3: 0.385875}.items():
        assert close(ranks[page], want)


def test_repeated_edge_counts_every_time(spark):
    ranks = as_dict(rank_links(spark, links_df(spark, [(1, 2), (1, 2), (1, 3)]), 0.85, 1, 0.0).ranks)
    for page, want in {1: 0.15, 2: 0.716666667, 3: 0.433333333}.items():
        assert close(ranks[page], want, 1e-8)


def test_self_loop(spark):
    one = as_dict(rank_links(spark, links_df(spark, [(1, 1), (1, 2)]), 0.85, 1, 0.0).ranks)
    two = as_dict(rank_links(spark, links_df(spark, [(1, 1), (1, 2)]), 0.85, 2, 0.0).ranks)
    assert close(one[1], 0.575) and close(one[2], 0.575)
    assert close(two[1], 0.394375) and close(two[2], 0.394375)


def test_strict_threshold(spark):
    res = rank_links(spark, links_df(spark, [(1, 2)]), 0.5, 5, 0.25)
    assert [tuple(r) for r in res.trace.orderBy("iteration").collect()] == [(1, 1.5), (2, 0.25), (3, 0.0)]
    assert as_dict(res.ranks) == {1: 0.5, 2: 0.75}


def test_no_edges_gives_one_zero_delta(spark):
    res = rank_links(spark, links_df(spark, []), 0.85, 5, 0.01)
    assert res.ranks.count() == 0
    assert [tuple(r) for r in res.trace.collect()] == [(1, 0.0)]


def test_parameters_are_checked_before_reading(spark):
    for bad in [dict(damping=1.5), dict(damping=-0.1), dict(max_iter=-1), dict(min_diff=float("nan"))]:
        args = dict(damping=0.85, max_iter=5, min_diff=0.01) | bad
        with pytest.raises(ValueError):
            rank_links(spark, None, **args)


def test_orphan_state_row_is_dropped_by_a_step(spark):
    state = spark.createDataFrame([(1, 1.0, [2]), (9, 5.0, [])], "id bigint, rank double, outlinks array<bigint>")
    nxt = rank_step(state, 0.85)
    got = {r.id: (round(r.rank, 12), r.outlinks) for r in nxt.collect()}
    assert got == {1: (0.15, [2]), 2: (1.0, [])}
    assert close(rank_delta(state, nxt).first().delta, 1.85)


@pytest.mark.parametrize("broadcasts", ["on", "off"])
def test_chunks_of_sources_give_the_same_ranks(spark, broadcasts):
    pairs = [(1, i) for i in range(2, 60)] + [(i, (i * 7) % 59 + 1) for i in range(2, 60)] + [(3, 1), (3, 1)]
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if broadcasts == "off":
        # With broadcasts off the state always takes the shuffle join path.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plain = as_dict(rank_links(spark, links_df(spark, pairs), 0.85, 4, 0.0, chunk_targets=10**9).ranks)
        split = as_dict(rank_links(spark, links_df(spark, pairs), 0.85, 4, 0.0, chunk_targets=3).ranks)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    want = as_dict(rank_links(spark, links_df(spark, pairs), 0.85, 4, 0.0).ranks)
    assert plain.keys() == split.keys() == want.keys()
    assert all(close(plain[k], split[k], 1e-12) and close(want[k], split[k], 1e-12) for k in plain)


def test_grouped_runs_match_single_runs(spark):
    edges = collapse_edges(links_df(spark, SAMPLE))
    runs = spark.createDataFrame(
        [("a", 0.85, 0, 5, 0.0), ("b", 0.5, 0, 3, 0.0), ("c", 0.85, 0, 100, 0.01)],
        "run_id string, damping double, start int, max_iter int, min_diff double",
    )
    state = initial_state(edges).crossJoin(runs.select("run_id", "damping"))
    res = run_rank_loop(spark, edges, state, damping="damping", keys=["run_id", "damping"], runs=runs)
    got = {(r.run_id, r.id): (r.rank, r.iteration) for r in res.ranks.collect()}
    for run_id, d, k, theta, stop in [("a", 0.85, 5, 0.0, 5), ("b", 0.5, 3, 0.0, 3), ("c", 0.85, 100, 0.01, 12)]:
        single = as_dict(rank_links(spark, links_df(spark, SAMPLE), d, k, theta).ranks)
        for page, rank in single.items():
            assert close(got[(run_id, page)][0], rank, 1e-12)
            assert got[(run_id, page)][1] == stop
    trace = res.trace.where(F.col("run_id") == "c").count()
    assert trace == 12


def test_runs_with_equal_damping_share_a_trajectory(spark):
    runs = spark.createDataFrame(
        [("a", 0.85, 5, 0.0), ("b", 0.85, 2, 0.0), ("c", 0.85, 100, 0.01), ("d", 0.5, 0, 0.0)],
        "run_id string, damping double, max_iter int, min_diff double",
    )
    edges = collapse_edges(links_df(spark, SAMPLE))
    res = run_rank_loop(spark, edges, damping="damping", keys=["damping"], runs=runs)
    got = {}
    for r in res.ranks.collect():
        got.setdefault((r.run_id, r.iteration), {})[r.id] = r.rank
    assert set(got) == {("a", 5), ("b", 2), ("c", 12), ("d", 0)}
    assert got[("d", 0)] == {1: 1.0, 2: 1.0, 3: 1.0, 5: 1.0}
    for (run_id, k), ranks in got.items():
        if k:
            want = as_dict(rank_links(spark, links_df(spark, SAMPLE), 0.85, k, 0.0).ranks)
            assert ranks.keys() == want.keys() and all(close(ranks[p], want[p], 1e-12) for p in want)
    counts = {r.run_id: r["count"] for r in res.trace.groupBy("run_id").count().collect()}
    assert counts == {"a": 5, "b": 2, "c": 12}


def test_chained_updates_equal_single_ones(spark):
    one = as_dict(rank_links(spark, links_df(spark, SAMPLE), 0.85, 7, 0.0).ranks)
    chained = as_dict(rank_links(spark, links_df(spark, SAMPLE), 0.85, 7, 0.0, steps_per_write=3).ranks)
    assert one.keys() == chained.keys() and all(close(one[p], chained[p], 1e-12) for p in one)


def test_chained_updates_broadcast_no_ranks(spark):
    graph = chunk_graph(spark, collapse_edges(links_df(spark, [(1, 2), (2, 1), (2, 3)])))
    try:
        state = rank_update(rank_update(graph.first_state(), graph, 0.85), graph, 0.85)
        assert "Broadcast" not in state._jdf.queryExecution().executedPlan().toString()
    finally:
        graph.release()
