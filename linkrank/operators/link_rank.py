"""Ranking a link graph: fixed iteration counts, threshold stops and the fixed point."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.graph import collapse_edges
from linkrank.operators.iterate import (
    CHUNK_TARGETS,
    TRACE_SCHEMA,
    RankLoopResult,
    StateHook,
    chunk_graph,
    rank_update,
    run_rank_loop,
    state_path,
    validate_parameters,
    write_state,
)
from linkrank.session import remove_own_tree, scratch_dir

# Updates chained per written state where no threshold has to be tested in between.
CHAINED_UPDATES = 5
# The same on the way to the fixed point.
CONVERGING_UPDATES = 8
# Share of a page's rank below which a change counts as rounding.
ROUNDING = 1e-13


def rank_links(
    spark: SparkSession,
    links: DataFrame,
    damping: float = 0.85,
    max_iter: int = 5,
    min_diff: float = 0.01,
    *,
    on_state: StateHook | None = None,
    chunk_targets: int = CHUNK_TARGETS,
    steps_per_write: int = 1,
) -> RankLoopResult:
    """Rank the pages of ``links`` (``src``, ``dst``; one row per link).

    Starts from rank 1.0 for every page with an out-link and repeats the damped update
    until ``delta < min_diff`` or ``max_iter`` updates. ``min_diff <= 0`` gives exactly
    ``max_iter`` updates; ``max_iter = 0`` returns the initial state. ``steps_per_write``
    chains updates whose total changes are not needed.
    """
    validate_parameters(damping, max_iter, min_diff)
    return run_rank_loop(
        spark,
        collapse_edges(links),
        damping=damping,
        max_iter=max_iter,
        min_diff=min_diff,
        on_state=on_state,
        chunk_targets=chunk_targets,
        steps_per_write=steps_per_write,
    )


def fixed_point_stop(damping: float, rel_tol: float) -> float:
    """The largest change of any page below which every rank is within ``rel_tol`` of the fixed point.

    What is left to add to the ranks is at most ``eps * sum_j (d M)^j 1`` when no page changed
    by more than ``eps``, and the fixed point itself is ``(1 - d) * sum_j (d M)^j 1``. So no
    page's relative error exceeds ``eps / (1 - d)``, whatever the size of the graph. Half of
    the tolerance is kept as a margin for rounding.
    """
    if not 0.0 <= damping < 1.0:
        raise ValueError("the fixed point needs 0 <= damping < 1")
    return float("inf") if damping == 0.0 else 0.5 * rel_tol * (1.0 - damping)


def ranks_after(spark: SparkSession, links: DataFrame, updates: int, damping: float = 0.85) -> DataFrame:
    """``(id, rank, out_degree)`` after exactly ``updates`` damped updates from iteration 0."""
    result = rank_links(spark, links, damping, updates, 0.0, steps_per_write=CHAINED_UPDATES)
    return result.ranks.drop("iteration")


def fixed_point_ranks(
    spark: SparkSession,
    links: DataFrame,
    damping: float = 0.85,
    rel_tol: float = 1e-6,
    start: DataFrame | None = None,
    max_iter: int = 10_000,
) -> RankLoopResult:
    """Iterate until every rank is provably within ``rel_tol`` (relative) of the fixed point.

    ``start`` optionally gives ``(id, rank)`` to start from (a warm start); pages of the
    graph missing from it start at 1.0, and the result does not depend on it. Raises an
    error when ``max_iter`` updates don't reach the point.
    """
    return converged_ranks(spark, collapse_edges(links), damping, rel_tol, start, max_iter)


def converged_ranks(
    spark: SparkSession,
    edges: DataFrame,
    damping: float = 0.85,
    rel_tol: float = 1e-6,
    start: DataFrame | None = None,
    max_iter: int = 10_000,
) -> RankLoopResult:
    """:func:`fixed_point_ranks` on collapsed edges ``(src, dst, mult)``.

    Updates are chained, and each written state is tested. After many updates what is left to
    change shrinks by nearly the same factor each time, so the next updates start from where
    that factor leads (an extrapolation). It saves updates and cannot spoil the result: the
    bound holds wherever an update that changes little started from. Changes within rounding
    of a page's own rank don't count, or hubs with huge ranks would never come to rest.
    """
    stop = fixed_point_stop(damping, rel_tol)
    graph = chunk_graph(spark, edges)
    workdir = scratch_dir(spark, "fixed-point")
    trace: list[tuple[int, float]] = []
    try:
        state = graph.pages()
        if start is not None:
            state = state.join(start.select("id", "rank"), "id", "left")
        else:
            state = state.withColumn("rank", F.lit(1.0))
        state = state.selectExpr("id", "coalesce(rank, 1D) AS rank", "out_degree", "chunks")
        step = 0
        while step < max_iter:
            for _ in range(CONVERGING_UPDATES):
                state = rank_update(state, graph, damping, last_change=True)
            seen = Observation()
            measured = state.observe(
                seen,
                F.expr(f"max(abs(change) - {ROUNDING}D * abs(rank)) AS largest"),
                F.expr("sum(change * last_change) / nullif(sum(last_change * last_change), 0) AS factor"),
            )
            state = write_state(spark, measured, workdir, step + CONVERGING_UPDATES)
            if step:
                remove_own_tree(spark, state_path(workdir, step))
            step += CONVERGING_UPDATES
            largest, factor = seen.get["largest"] or 0.0, seen.get["factor"] or 0.0
            trace.append((step, largest))
            if largest < stop:
                ranks = state.select("id", "rank", "out_degree", F.lit(step).alias("iteration"))
                return RankLoopResult(ranks, spark.createDataFrame(trace, TRACE_SCHEMA), workdir, step)
            if 0.0 < factor < damping:
                state = state.withColumn("rank", F.expr(f"rank + {factor / (1.0 - factor)!r}D * change"))
    finally:
        graph.release()
    raise RuntimeError(f"the ranks are not within {rel_tol} of the fixed point after {max_iter} updates")
