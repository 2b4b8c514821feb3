"""Following links outwards: the least number of clicks from a set of start pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkrank.session import scratch_dir

_LEVEL_SCHEMA = "id bigint, depth int"


def click_depths(spark: SparkSession, links: DataFrame, starts: DataFrame) -> DataFrame:
    """``(id, depth)`` of every page that a path of ``links`` reaches from ``starts`` (``id``).

    The search goes level by level. Only the pages reached last are joined with the links, and
    it ends when a level reaches no new page, however deep that is. Each level is written once
    (``depth=<n>``), so nothing is computed twice and a lost executor repeats one level.
    """
    pairs_path, root = scratch_dir(spark, "link-pairs"), scratch_dir(spark, "click-depth")
    links.select("src", "dst").distinct().write.parquet(pairs_path)
    pairs = spark.read.schema("src bigint, dst bigint").parquet(pairs_path)
    found = starts.select("id").distinct()
    depth = 0
    while True:
        seen = Observation()
        found.observe(seen, F.count(F.lit(1)).alias("pages")).write.parquet(f"{root}/depth={depth}")
        reached = spark.read.schema(_LEVEL_SCHEMA).parquet(root)
        if seen.get["pages"] == 0:
            return reached
        latest = reached.where(F.col("depth") == depth).select(F.col("id").alias("src"))
        targets = pairs.join(latest, "src", "left_semi").select(F.col("dst").alias("id")).distinct()
        found = targets.join(reached.select("id"), "id", "left_anti")
        depth += 1
