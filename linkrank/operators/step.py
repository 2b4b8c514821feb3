"""Single-step operators on the rank-state format ``(id, rank, outlinks)``.

These are the pieces of one update, for callers that hold states as out-link arrays
(saved states, restarts). The iteration loop in :mod:`linkrank.operators.iterate` does
the same arithmetic on collapsed edge rows instead, so a page with very many out-links
never has to travel as one array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.iterate import damped


def drop_dangling(state: DataFrame) -> DataFrame:
    """Rows with at least one out-link (the only ones that pass rank on)."""
    return state.where(F.size("outlinks") > 0)


def rank_contributions(state: DataFrame) -> DataFrame:
    """``(src, dst, contribution)``: each page's rank split evenly over its out-links."""
    senders = drop_dangling(state)
    share = F.col("rank") / F.size("outlinks")
    return senders.select(
        F.col("id").alias("src"), F.explode("outlinks").alias("dst"), share.alias("contribution")
    )


def sum_contributions(contributions: DataFrame) -> DataFrame:
    """``(id, inflow)``: total share each target receives (combined map-side)."""
    return contributions.groupBy(F.col("dst").alias("id")).agg(F.sum("contribution").alias("inflow"))


def apply_damping(inflow: DataFrame, damping: float = 0.85) -> DataFrame:
    """``(id, rank)`` with ``rank = (1 - d) + d * inflow``."""
    return inflow.select("id", damped("inflow", damping).alias("rank"))


def rank_step(state: DataFrame, damping: float = 0.85) -> DataFrame:
    """One synchronous update of ``(id, rank, outlinks)``.

    The new state holds every page that has out-links or receives a share; out-link
    lists are carried over (empty for pages that only receive). A row with neither
    out-links nor in-links is dropped.
    """
    inflow = sum_contributions(rank_contributions(state))
    lists = drop_dangling(state).select("id", "outlinks")
    joined = lists.join(inflow, "id", "full")
    return joined.select(
        "id",
        damped("inflow", damping).alias("rank"),
        F.coalesce(F.col("outlinks"), F.array().cast("array<bigint>")).alias("outlinks"),
    )


def rank_delta(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row ``delta``: L1 change over the ids of ``new``; a missing old rank counts 0."""
    joined = new.select("id", "rank").join(old.select("id", F.col("rank").alias("old")), "id", "left")
    change = F.abs(F.col("rank") - F.coalesce(F.col("old"), F.lit(0.0)))
    return joined.agg(F.coalesce(F.sum(change), F.lit(0.0)).alias("delta"))
