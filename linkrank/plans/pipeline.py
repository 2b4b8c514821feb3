"""The whole ranking job: links in, ranks iterated, URLs attached, sorted ranking written.

Output folder layout (nothing else in it is touched)::

    <output>/ranks0, ranks1, ...   each computed iteration's state, id<TAB>rank<TAB>o1,o2
    <output>/ranking               rank<TAB>url lines, descending rank, ties by id
    <output>/trace                 (iteration, delta) of every update, as Parquet
    <output>/unresolved            ids of ranked pages without a URL, as Parquet

With ``overwrite=False`` the job refuses to start when ``ranking`` or ``ranks0`` exists;
with ``overwrite=True`` it replaces only the folders it writes. Older, higher
``ranks<k>`` from a previous run may remain, so never infer the last iteration from the
folder: :class:`RankPagesResult` reports it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.graph import build_adjacency
from linkrank.operators.iterate import validate_parameters
from linkrank.operators.link_rank import rank_links
from linkrank.operators.ranking import attach_urls
from linkrank.session import path_exists
from linkrank.sources.rank_state import state_path, write_rank_state
from linkrank.sources.ranking_text import write_ranking


@dataclass
class RankPagesResult:
    ranking: DataFrame  # (id, url, rank) of every active page
    trace: DataFrame  # (iteration, delta) of every update run
    unresolved: DataFrame  # (id) of ranked pages without a URL
    iteration: int  # the iteration that was ranked
    output: str


def rank_pages(
    spark: SparkSession,
    links: DataFrame,
    urls: DataFrame,
    output: str,
    damping: float = 0.85,
    max_iter: int = 5,
    min_diff: float = 0.01,
    overwrite: bool = False,
    keep_states: bool = True,
    strict_urls: bool = False,
) -> RankPagesResult:
    """Rank ``links`` (``src``, ``dst``), attach ``urls`` (``id``, ``url``), write the ranking.

    Parameters are checked before any data is read. ``strict_urls`` makes writing the
    ranking fail naming a ranked id without a URL; otherwise such pages get an empty URL
    and are listed in ``unresolved``.
    """
    validate_parameters(damping, max_iter, min_diff)
    mode = "overwrite" if overwrite else "errorifexists"
    ranking_path = f"{output.rstrip('/')}/ranking"
    if not overwrite:
        for existing in (ranking_path, state_path(output, 0)):
            if path_exists(spark, existing):
                raise FileExistsError(f"{existing} exists; pass overwrite=True to replace it")

    adjacency = None
    if keep_states:
        adjacency = build_adjacency(links).select("id", "outlinks").persist()

    def save(step: int, state: DataFrame) -> None:
        with_links = state.join(adjacency, "id", "left").select(
            "id", "rank", F.coalesce(F.col("outlinks"), F.array().cast("array<bigint>")).alias("outlinks")
        )
        write_rank_state(with_links, output, step, mode)

    try:
        res = rank_links(spark, links, damping, max_iter, min_diff, on_state=save if keep_states else None)
    finally:
        if adjacency is not None:
            adjacency.unpersist()
    ranks = res.ranks.select("id", "rank")
    ranking = attach_urls(ranks, urls, on_missing="error" if strict_urls else "null").select("id", "url", "rank")
    write_ranking(ranking, ranking_path, mode)
    unresolved = ranks.join(urls.where(F.col("url").isNotNull()), "id", "left_anti").select("id")
    # Both stay with the ranking: how it converged, and which pages it could not name.
    res.trace.write.mode(mode).parquet(f"{output.rstrip('/')}/trace")
    unresolved.write.mode(mode).parquet(f"{output.rstrip('/')}/unresolved")
    return RankPagesResult(ranking, res.trace, unresolved, res.steps, output)
