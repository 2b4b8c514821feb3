"""Refreshing the ranking as links stream in.

Each micro-batch appends its link rows to the received-links table, then ranks all
links received so far with the five-update loop and publishes the result under
``rankings/batch=<id>``. The last published ranking is the ranking of every link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.operators.graph import link_rows
from linkrank.operators.link_rank import rank_links
from linkrank.session import list_names


def rerank_on_arrival(
    spark: SparkSession, links: DataFrame, out: str, checkpoint: str, damping: float = 0.85, iterations: int = 5
) -> StreamingQuery:
    """Start the refresh stream; rankings land in ``out/rankings/batch=<id>``."""
    received = f"{out}/links"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch.select("src", "dst").write.mode("overwrite").parquet(f"{received}/batch={batch_id}")
        # Batches above this one may exist from a run that failed after writing them;
        # only batches up to the current one count.
        everything = spark.read.parquet(received).where(F.col("batch") <= batch_id)
        ranks = rank_links(spark, link_rows(everything), damping, iterations, 0.0).ranks.select("id", "rank")
        ranks.write.mode("overwrite").parquet(f"{out}/rankings/batch={batch_id}")

    return (
        links.writeStream.foreachBatch(refresh)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def latest_ranking(spark: SparkSession, out: str) -> DataFrame:
    """The most recently published ranking ``(id, rank)``."""
    batches = [int(n.split("=", 1)[1]) for n in list_names(spark, f"{out}/rankings") if n.startswith("batch=")]
    if not batches:
        return spark.createDataFrame([], "id bigint, rank double")
    return spark.read.parquet(f"{out}/rankings/batch={max(batches)}")
