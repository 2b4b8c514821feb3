"""The damped rank iteration over collapsed edges, for one or many runs at once.

Recurrence (ranks are not normalised and pages without out-links pass nothing on)::

    r_0(v) = 1.0                        for v with an out-link
    r_k(v) = (1 - d) + d * SUM_{u->v} r_{k-1}(u) * mult(u, v) / outdeg(u)
    delta_k = SUM_{v in r_k} |r_k(v) - r_{k-1}(v)|     (absent r_{k-1}(v) counts 0)

The loop stops after the first k with ``delta_k < min_diff`` (strict) or at ``max_iter``.

Plan of one update
------------------
* The targets of a source are split into *chunks* of bounded size, so a page that links to
  a large part of the graph is spread over many tasks. The edges are partitioned by
  ``(graph, src, chunk)`` once and kept; an update moves only the ranks.
* Every page also has one *carry* row among the edges. It points from the page to itself,
  passes no rank, and brings the page's old rank, out-degree and number of chunks into the
  next state. An update therefore reads the state once: one join with the edges and one
  ``groupBy(id)``. Updates can be chained without the plan doubling.
* Partial aggregation absorbs pages with a huge in-degree.
* States are written as Parquet under the session's checkpoint folder, so lineage never
  grows and a lost executor re-runs at most the updates since the last one written. The
  total change is taken while the state is written.
* Several runs (dampings, submitted configurations, separate graphs) share the loop:
  ``keys`` names the columns that tell apart rank trajectories, ``edge_keys`` the subset
  that selects the graph.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from linkrank.session import remove_own_tree, scratch_dir

# Most distinct targets of one source that a chunk of edges holds.
CHUNK_TARGETS = 100_000
# Bytes of one edge row when sizing partitions.
EDGE_ROW_BYTES = 48
# Edges below which another task costs more than it saves.
TASK_EDGES = 50_000


def validate_parameters(damping: float, max_iter: int, min_diff: float) -> None:
    """Reject settings the update is not defined for, before any data is read."""
    if damping is None or not (0.0 <= float(damping) <= 1.0):
        raise ValueError(f"damping must lie in [0, 1], got {damping!r}")
    if max_iter is None or int(max_iter) < 0:
        raise ValueError(f"max_iter must be >= 0, got {max_iter!r}")
    if min_diff is None or math.isnan(float(min_diff)):
        raise ValueError(f"min_diff must be a number, got {min_diff!r}")


def damped_sql(inflow: str, damping: float | str, base: str | None = None) -> str:
    """SQL for ``(1 - d) * base + d * inflow``; a missing inflow counts 0.

    ``damping`` is a number or the name of a column, ``base`` a column (1 by default).
    ``1 - d`` is taken in decimal, so that d = 0.85 gives exactly the double 0.15.
    """
    if isinstance(damping, str):
        rest = f"CAST(1 - CAST(CAST({damping} AS STRING) AS DECIMAL(38,18)) AS DOUBLE)"
    else:
        damping = repr(float(damping))
        rest, damping = f"{float(Decimal(1) - Decimal(damping))!r}D", f"{damping}D"
    start = f"{rest} * coalesce({base}, 0D)" if base else rest
    return f"({start} + {damping} * coalesce({inflow}, 0D))"


def damped(inflow: str, damping: float | str) -> Column:
    """``(1 - d) + d * inflow`` for a column of shares received, a missing one counting 0."""
    return F.expr(damped_sql(inflow, damping))


def edge_partitions(spark: SparkSession, n_edges: int) -> int:
    """Partitions for the kept edges: at most about one advisory partition size each, and
    enough for every core as soon as a task has some work to do."""
    advisory = spark._jsparkSession.sessionState().conf().getConfString(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m"
    )
    target = int(spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(advisory))
    even = min(spark.sparkContext.defaultParallelism, math.ceil(n_edges / TASK_EDGES))
    return max(math.ceil(n_edges * EDGE_ROW_BYTES / max(target, 1)), even, 1)


@dataclass
class ChunkedGraph:
    """Edges in chunks plus one carry row per page, partitioned and kept for the loop.

    ``links``: ``(edge_keys, src, chunk, dst, mult, out_degree, chunks, <page columns>)``. On
    carry rows ``mult`` is 0 and ``src = dst``; on all others the last columns are null.
    """

    links: DataFrame
    path: str
    edge_keys: tuple[str, ...]
    page_columns: tuple[str, ...] = ()

    def pages(self) -> DataFrame:
        """``(edge_keys, id, out_degree, chunks, <page columns>)`` of every page in a link."""
        return self.links.where("mult = 0").select(
            *self.edge_keys, F.col("src").alias("id"), "out_degree", "chunks", *self.page_columns
        )

    def first_state(self) -> DataFrame:
        """Iteration 0: rank 1.0 for every page with an out-link."""
        return self.pages().where("out_degree > 0").withColumn("rank", F.lit(1.0))

    def release(self) -> None:
        self.links.unpersist()
        remove_own_tree(self.links.sparkSession, self.path)


def chunk_graph(
    spark: SparkSession,
    edges: DataFrame,
    edge_keys: Sequence[str] = (),
    chunk_targets: int = CHUNK_TARGETS,
    page_values: DataFrame | None = None,
) -> ChunkedGraph:
    """Prepare collapsed edges ``(edge_keys, src, dst, mult)`` for :func:`rank_update`.

    ``page_values`` ``(edge_keys, id, ...)`` adds columns that each page's row carries from
    state to state; pages without a row there hold nulls.
    """
    keys = list(edge_keys)
    edges = edges.select(*keys, "src", "dst", F.col("mult").cast("long").alias("mult"))
    # Written once, as several parts of the graph are made from them.
    given = scratch_dir(spark, "edges")
    edges.write.parquet(given)
    edges = spark.read.schema(edges.schema).parquet(given)
    sources = edges.groupBy(*keys, "src").agg(
        F.sum("mult").alias("out_degree"),
        F.ceil(F.count(F.lit(1)) / F.lit(int(chunk_targets))).cast("int").alias("chunks"),
    )
    # At most one row in ``chunk_targets`` edges; Spark picks the join by their real size.
    large = sources.where(F.col("chunks") > 1).select(*keys, "src", F.col("chunks").alias("_n"))
    chunk = F.coalesce(F.pmod(F.xxhash64("dst"), F.col("_n")), F.lit(0)).cast("int")
    targets = edges.selectExpr(*keys, "dst AS id", "0L AS out_degree", "1 AS chunks")
    pages = sources.withColumnRenamed("src", "id").unionByName(targets)
    pages = pages.groupBy(*keys, "id").agg(*[F.max(c).alias(c) for c in ("out_degree", "chunks")])
    page_columns: list[str] = []
    if page_values is not None:
        page_columns = [c for c in page_values.columns if c not in (*keys, "id")]
        pages = pages.join(page_values, [*keys, "id"], "left")
    carry = pages.selectExpr(
        *keys, "id AS src", "0 AS chunk", "id AS dst", "0L AS mult", "out_degree", "chunks", *page_columns
    )
    rows = edges.join(large, [*keys, "src"], "left").select(*keys, "src", chunk.alias("chunk"), "dst", "mult")
    rows = rows.unionByName(carry, allowMissingColumns=True)
    path, seen = scratch_dir(spark, "links"), Observation()
    rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    remove_own_tree(spark, given)
    # The kept rows use persist(), not checkpoint(): a cached relation keeps its hash
    # partitioning, so an update moves only the state. Lost blocks are read from the files again.
    links = spark.read.schema(rows.schema).parquet(path)
    links = links.repartition(edge_partitions(spark, seen.get["rows"]), *keys, "src", "chunk").persist()
    return ChunkedGraph(links, path, tuple(keys), tuple(page_columns))


def rank_update(
    state: DataFrame,
    graph: ChunkedGraph,
    damping: float | str,
    keys: Sequence[str] = (),
    vectors: dict[str, str | None] | None = None,
    last_change: bool = False,
) -> DataFrame:
    """One synchronous update: ``(keys, id, rank, out_degree, chunks, change)``.

    The new state holds every page that receives a share or has out-links. ``change`` is the
    new rank less the previous one (0 if absent). ``last_change`` adds that of the update before.
    ``vectors`` maps the value columns to update to the page column that scales their base
    term (None: 1); the changes belong to the first.

    Expressions are given as SQL text: a long loop builds thousands of them, and a text is
    one call to the JVM.
    """
    vectors = vectors or {"rank": None}
    first = next(iter(vectors))
    carried = ["out_degree", "chunks", *graph.page_columns]
    before = ["_change"] if last_change else []
    # The ranks go to the kept edges by a shuffle at any size: broadcasts of many chained updates
    # would fill the driver. Hashing the ranks saves sorting the edges again for each update.
    senders = state.selectExpr(
        *keys,
        "id AS src",
        "explode(sequence(0, chunks - 1)) AS chunk",
        f"{first} AS _old",
        *["change AS _change" if "change" in state.columns else "0D AS _change" for _ in before],
        *[f"{v} / nullif(out_degree, 0) AS {v}" for v in vectors],
    ).hint("shuffle_hash")
    grouped = (
        senders.join(graph.links, [*graph.edge_keys, "src", "chunk"])
        .groupBy(*keys, "dst")
        .agg(
            *[F.expr(f"sum({v} * mult) AS {v}") for v in vectors],
            *[F.expr(f"max(IF(mult = 0, {c}, NULL)) AS {c}") for c in ("_old", *before)],
            *[F.expr(f"max({c}) AS {c}") for c in carried],
        )
    )
    new = {v: damped_sql(v, damping, base) for v, base in vectors.items()}
    return grouped.selectExpr(
        *keys,
        "dst AS id",
        *[f"{value} AS {v}" for v, value in new.items()],
        "coalesce(out_degree, 0L) AS out_degree",
        "coalesce(chunks, 1) AS chunks",
        *graph.page_columns,
        f"{new[first]} - coalesce(_old, 0D) AS change",
        *[f"coalesce({c}, 0D) AS last_change" for c in before],
    )


def with_chunks(state: DataFrame, graph: ChunkedGraph, keys: Sequence[str] = ()) -> DataFrame:
    """A given state ``(keys, id, rank)`` with the degrees and chunks of its pages.

    Pages in no link keep their row (and leave the state at the next update).
    """
    return state.select(*keys, "id", "rank").join(graph.pages(), [*graph.edge_keys, "id"], "left").selectExpr(
        *keys, "id", "rank", "coalesce(out_degree, 0L) AS out_degree", "coalesce(chunks, 1) AS chunks"
    )


@dataclass
class RankLoopResult:
    """Outcome of :func:`run_rank_loop`.

    ``ranks``: ``(run columns, id, rank, out_degree, iteration)`` at each run's stopping iteration.
    ``trace``: ``(run columns, iteration, delta)`` for every iteration each run executed.
    """

    ranks: DataFrame
    trace: DataFrame
    workdir: str
    steps: int


StateHook = Callable[[int, DataFrame], None]


def run_rank_loop(
    spark: SparkSession,
    edges: DataFrame | ChunkedGraph,
    state: DataFrame | None = None,
    *,
    damping: float | str = 0.85,
    max_iter: int = 5,
    min_diff: float = 0.01,
    keys: Sequence[str] = (),
    edge_keys: Sequence[str] = (),
    runs: DataFrame | None = None,
    workdir: str | None = None,
    chunk_targets: int = CHUNK_TARGETS,
    on_state: StateHook | None = None,
    steps_per_write: int = 1,
) -> RankLoopResult:
    """Iterate the damped update over collapsed ``edges``, from ``state`` or from iteration 0.

    Single run: ``keys`` empty, scalar ``damping``/``max_iter``/``min_diff``.

    Many runs: ``keys`` are the columns that tell rank trajectories apart (``edge_keys`` the
    subset shared with ``edges``); ``damping`` may name one of them. ``runs`` may give one row
    per run with ``keys``, columns of its own, ``max_iter``, ``min_diff`` and, optionally,
    ``start`` (the iteration number of ``state``). Runs with equal ``keys`` share one
    trajectory, which ends when the last of them stops.

    ``on_state(step, df)`` is called with each written state, e.g. to save it as text.
    ``steps_per_write > 1`` chains that many updates per written state. Thresholds and caps are
    then tested on the last of them only, so it is meant for fixed counts.
    """
    keys, edge_keys = list(keys), list(edge_keys)
    if not set(edge_keys) <= set(keys):
        raise ValueError("edge_keys must be a subset of keys")
    if runs is None:
        validate_parameters(0.5 if isinstance(damping, str) else damping, max_iter, min_diff)
    workdir = workdir or scratch_dir(spark, "rank-loop")
    own = not isinstance(edges, ChunkedGraph)
    graph = chunk_graph(spark, edges, edge_keys, chunk_targets) if own else edges
    try:
        if state is None:
            first = graph.first_state()
            if set(keys) != set(edge_keys):
                if runs is None:
                    raise ValueError("runs or a state must say which trajectories to start")
                named = runs.select(*keys).distinct()
                first = first.join(named, edge_keys) if edge_keys else first.crossJoin(F.broadcast(named))
        else:
            first = with_chunks(state, graph, keys)
        first = first.select(*keys, "id", "rank", "out_degree", "chunks")
        if keys:
            if runs is None:
                runs = first.select(*keys).distinct().select(
                    "*", F.lit(int(max_iter)).alias("max_iter"), F.lit(float(min_diff)).alias("min_diff")
                )
            return _grouped_loop(spark, graph, first, damping, keys, runs, workdir, on_state, steps_per_write)
        return _single_loop(spark, graph, first, damping, max_iter, min_diff, workdir, on_state, steps_per_write)
    finally:
        if own:
            graph.release()


def state_path(workdir: str, step: int) -> str:
    return f"{workdir}/state/step={step:05d}"


def write_state(spark: SparkSession, df: DataFrame, workdir: str, step: int) -> DataFrame:
    path = state_path(workdir, step)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


TRACE_SCHEMA = StructType(
    [StructField("iteration", IntegerType(), False), StructField("delta", DoubleType(), False)]
)
TOTAL_CHANGE = "sum(abs(change))"


def _single_loop(
    spark, graph, state, damping, max_iter, min_diff, workdir, on_state, steps_per_write
) -> RankLoopResult:
    if on_state or max_iter == 0:
        state = write_state(spark, state, workdir, 0)
    if on_state:
        on_state(0, state)
    trace: list[tuple[int, float]] = []
    step = 0
    while step < max_iter:
        last = step
        for _ in range(min(steps_per_write, max_iter - step)):
            state = rank_update(state, graph, damping)
            step += 1
        seen = Observation()
        measured = state.observe(seen, F.expr(TOTAL_CHANGE).alias("delta"))
        state = write_state(spark, measured.drop("change"), workdir, step)
        trace.append((step, float(seen.get["delta"] or 0.0)))
        if on_state:
            on_state(step, state)
        # Nothing refers to the previous state any more: the new one was read from disk.
        remove_own_tree(spark, state_path(workdir, last))
        if trace[-1][1] < min_diff:
            break
    ranks = state.select("id", "rank", "out_degree", F.lit(step).alias("iteration"))
    return RankLoopResult(ranks, spark.createDataFrame(trace, TRACE_SCHEMA), workdir, step)


def _grouped_loop(
    spark, graph, state, damping, keys, runs, workdir, on_state, steps_per_write
) -> RankLoopResult:
    """Trajectories share every update; ``<workdir>/status`` keeps one row per run and step.

    States meet the runs by broadcasts: dealt out by run, all pages of a run would go to one task.
    """
    start = F.coalesce("start", F.lit(0)) if "start" in runs.columns else F.lit(0)
    names = [c for c in runs.columns if c not in ("start", "max_iter", "min_diff")]

    def record(status: DataFrame, step: int) -> tuple[DataFrame, int, int]:
        """Write the runs' status after ``step``; gives it back with the counts of going and stopped runs."""
        seen = Observation()
        stopped = F.count(F.when(F.col("stopped"), 1))
        path = f"{workdir}/status/step={step:05d}"
        status.observe(seen, F.count(F.lit(1)).alias("all"), stopped.alias("stopped")).write.parquet(path)
        counts = seen.get
        return spark.read.schema(status.schema).parquet(path), counts["all"] - counts["stopped"], counts["stopped"]

    status, going, stopped = record(
        runs.select(
            *names, start.cast("int").alias("start"), F.col("max_iter").cast("int"), F.col("min_diff").cast("double")
        ).select("*", F.col("start").alias("iteration"), F.lit(0.0).alias("delta"), (F.col("start") >= F.col("max_iter")).alias("stopped")),
        0,
    )
    state = write_state(spark, state, workdir, 0)
    if on_state:
        on_state(0, state)
    step = 0
    while going:
        running = status.where(~F.col("stopped"))
        if stopped:
            state = state.join(F.broadcast(running.select(*keys).distinct()), keys, "left_semi")
        last, kept = step, stopped > 0
        for _ in range(steps_per_write):
            state = rank_update(state, graph, damping, keys)
            step += 1
        state = write_state(spark, state, workdir, step)
        if on_state:
            on_state(step, state)
        deltas = state.groupBy(*keys).agg(F.expr(TOTAL_CHANGE).alias("_delta"))
        status = running.join(deltas, keys, "left").select(
            *names, "start", "max_iter", "min_diff",
            (F.col("start") + step).alias("iteration"), F.coalesce("_delta", F.lit(0.0)).alias("delta"),
        )
        done = (F.col("delta") < F.col("min_diff")) | (F.col("iteration") >= F.col("max_iter"))
        status, going, stopped = record(status.withColumn("stopped", done), step)
        # A state is only kept when some run ended on it.
        if not kept:
            remove_own_tree(spark, state_path(workdir, last))
    history = spark.read.parquet(f"{workdir}/status")
    ends = history.where("stopped").select(*names, "iteration", "step")
    ranks = spark.read.parquet(f"{workdir}/state").select(*keys, "id", "rank", "out_degree", "step")
    return RankLoopResult(
        ranks.join(F.broadcast(ends), [*keys, "step"]).select(*names, "id", "rank", "out_degree", "iteration"),
        history.where(F.col("step") > 0).select(*names, "iteration", "delta"),
        workdir,
        step,
    )
