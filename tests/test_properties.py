"""Properties of the loop on random multigraphs, checked against a NumPy brute force."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rank_helpers import as_dict, links_df
from linkrank.operators.link_rank import fixed_point_ranks, rank_links
from linkrank.operators.step import rank_step

graphs = st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=1, max_size=40)


def brute_force(pairs, d, k):
    """Ranks after k updates with absent pages counting 0, as plain arrays."""
    ids = sorted({x for p in pairs for x in p})
    index = {v: i for i, v in enumerate(ids)}
    deg = np.zeros(len(ids))
    for s, _ in pairs:
        deg[index[s]] += 1
    r = np.where(deg > 0, 1.0, 0.0)
    for _ in range(k):
        inflow = np.zeros(len(ids))
        for s, t in pairs:
            inflow[index[t]] += r[index[s]] / deg[index[s]]
        r = (1 - d) + d * inflow
    return {v: r[index[v]] for v in ids}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=graphs, d=st.sampled_from([0.5, 0.85, 1.0]), k=st.integers(1, 4))
def test_loop_matches_brute_force(spark, pairs, d, k):
    got = as_dict(rank_links(spark, links_df(spark, pairs), d, k, 0.0).ranks)
    want = brute_force(pairs, d, k)
    assert got.keys() == want.keys()
    assert all(abs(got[v] - want[v]) < 1e-9 for v in want)
    assert all(got[v] >= (1 - d) - 1e-12 for v in got)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=graphs)
def test_repeated_steps_equal_the_loop(spark, pairs):
    lists = {}
    for s, t in pairs:
        lists.setdefault(s, []).append(t)
    state = spark.createDataFrame([(s, 1.0, sorted(ts)) for s, ts in lists.items()], "id bigint, rank double, outlinks array<bigint>")
    for _ in range(3):
        state = rank_step(state, 0.85)
    stepped = as_dict(state)
    looped = as_dict(rank_links(spark, links_df(spark, pairs), 0.85, 3, 0.0).ranks)
    assert stepped.keys() == looped.keys()
    assert all(abs(stepped[v] - looped[v]) < 1e-12 for v in looped)


def test_fixed_point_solves_the_equation(spark):
    pairs = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 4), (5, 1), (5, 1), (2, 6)]
    got = as_dict(fixed_point_ranks(spark, links_df(spark, pairs), 0.85, 1e-6).ranks)
    ids = sorted(got)
    index = {v: i for i, v in enumerate(ids)}
    a = np.eye(len(ids))
    deg = {s: sum(1 for x, _ in pairs if x == s) for s, _ in pairs}
    for s, t in pairs:
        a[index[t], index[s]] -= 0.85 / deg[s]
    exact = np.linalg.solve(a, np.full(len(ids), 0.15))
    assert all(abs(got[v] - exact[index[v]]) <= 1e-6 * exact[index[v]] for v in ids)


def test_warm_start_reaches_the_same_fixed_point(spark):
    pairs = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 1)]
    cold = as_dict(fixed_point_ranks(spark, links_df(spark, pairs), 0.85, 1e-6).ranks)
    start = spark.createDataFrame([(1, 9.0), (2, 0.2)], "id bigint, rank double")
    warm = as_dict(fixed_point_ranks(spark, links_df(spark, pairs), 0.85, 1e-6, start=start).ranks)
    assert all(abs(cold[v] - warm[v]) <= 2e-6 * cold[v] for v in cold)
