"""Structured Streaming over the crawl feeds: link rows and page declarations.

Sources are Parquet folders read as file streams (new files are new micro-batches, in
arrival order). Every query keeps its progress in a checkpoint folder, so a stopped
query resumes where it left off, and a micro-batch replayed after a failure changes nothing.

Links, in-link counts and page URLs are merged into stored tables (``operators.tables``), so
no state is kept for ever in the stream. Daily counts write *changelogs*: per batch, the days
whose count changed with their current values; the current table is the latest value per day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from linkrank.operators import merged_table, tables
from linkrank.session import path_exists

LATE_AFTER = "2 hours"


def read_feed(
    spark: SparkSession, folder: str, schema: StructType, file_pattern: str = "*.parquet", max_files: int | None = None
) -> DataFrame:
    """A Parquet folder as a stream; ``max_files`` caps files per micro-batch."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def batch_writer(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink appending each micro-batch under ``root/batch=<id>``."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")

    return write


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to consume everything, surfacing its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df: DataFrame, sink, checkpoint: str, mode: str = "update") -> StreamingQuery:
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _read_changelog(spark: SparkSession, root: str, schema: str) -> DataFrame:
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(root)


# --- merged tables -----------------------------------------------------------------


def _merge_into(merge: Callable[..., DataFrame], feed: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Merge every micro-batch into the table, each once, also when it is repeated after a failure."""

    def sink(batch: DataFrame, number: int) -> None:
        merge(batch.sparkSession, table, batch, (checkpoint, number))

    return _start(feed, sink, checkpoint, mode="append")


def _read_merged(spark: SparkSession, table: str, schema: str) -> DataFrame:
    rows = merged_table.read(spark, table)
    return spark.createDataFrame([], schema) if rows is None else rows


def dedupe_links(links: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep one row per distinct full link row; a repeat only raises its ``copies``.

    Rows are equal if all five columns are (nulls equal).
    """
    return _merge_into(tables.merge_distinct_links, links, table, checkpoint)


def deduped_link_table(spark: SparkSession, table: str) -> DataFrame:
    """One row per distinct link row with ``copies``."""
    return _read_merged(
        spark, table, "src bigint, dst bigint, anchor string, seen_at timestamp, ingested_at timestamp, copies bigint"
    )


def count_in_links(links: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Running ``in_links`` and ``last_seen`` per target page (null targets ignored)."""
    return _merge_into(tables.merge_in_link_counts, links, table, checkpoint)


def in_link_table(spark: SparkSession, table: str) -> DataFrame:
    return _read_merged(spark, table, "id bigint, in_links bigint, last_seen timestamp")


def upsert_page_urls(declarations: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep the declaration with the highest ``decl_seq`` per page, whatever the order of arrival."""
    return _merge_into(tables.merge_current_urls, declarations, table, checkpoint)


def page_url_table(spark: SparkSession, table: str) -> DataFrame:
    """``(page_id, url, decl_seq)``: the winning declaration per page."""
    schema = "page_id bigint, latest struct<decl_seq:bigint,url:string,declared_at:timestamp>, versions bigint"
    return _read_merged(spark, table, schema).select("page_id", "latest.url", "latest.decl_seq")


# --- daily on-time counts ----------------------------------------------------------


def _utc_day(ts: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def is_late(seen_at: str = "seen_at", ingested_at: str = "ingested_at"):
    """A row is late when it arrived more than two hours after it was seen."""
    return F.col(ingested_at) > F.col(seen_at) + F.expr(f"INTERVAL {LATE_AFTER}")


def daily_links(links: DataFrame, out: str, checkpoint: str) -> list[StreamingQuery]:
    """Daily link counts by crawl day, late rows routed to a side table.

    * ``out/final``: on-time counts per day, emitted once (append mode) when the
      watermark on ``seen_at`` has passed the day's end plus two hours, after which no
      on-time row for the day can arrive (rows arrive in ingestion order).
    * ``out/on_time``: the running on-time count per day (update changelog), which also
      covers days still open when the input ends.
    * ``out/late``: every late row, as it arrives.
    """
    late = is_late()
    on_time = links.where(~late)
    final = (
        on_time.withWatermark("seen_at", LATE_AFTER)
        .groupBy(F.window("seen_at", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("on_time"))
        .select(_utc_day("w.start").alias("day"), "on_time")
    )
    running = on_time.groupBy(_utc_day("seen_at").alias("day")).agg(F.count(F.lit(1)).alias("on_time"))
    late_rows = links.where(late).withColumn("day", _utc_day("seen_at"))
    return [
        _start(final, batch_writer(f"{out}/final"), f"{checkpoint}/final", mode="append"),
        _start(running, batch_writer(f"{out}/on_time"), f"{checkpoint}/on_time"),
        _start(late_rows, batch_writer(f"{out}/late"), f"{checkpoint}/late", mode="append"),
    ]


def daily_link_table(spark: SparkSession, out: str) -> DataFrame:
    """``(day, on_time, late)`` for every day with any row."""
    on_time = _read_changelog(spark, f"{out}/on_time", "day date, on_time bigint").groupBy("day").agg(
        F.max("on_time").alias("on_time")
    )
    late = _read_changelog(spark, f"{out}/late", "day date").groupBy("day").agg(F.count(F.lit(1)).alias("late"))
    both = on_time.join(late, "day", "full")
    return both.select(
        "day",
        F.coalesce(F.col("on_time"), F.lit(0)).cast("long").alias("on_time"),
        F.coalesce(F.col("late"), F.lit(0)).cast("long").alias("late"),
    )
