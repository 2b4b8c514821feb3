"""Reading text files with their 0-based line numbers, independent of how files are split.

``spark.read.text`` yields lines without positions, and a large file is read as several
splits by different tasks. Each split is read in order by one task, so a
``monotonically_increasing_id`` taken on the scan is consecutive within a split. The line
number is then the number of lines in earlier splits of the same file plus the offset
inside the split; the per-split counts form a table with one row per split, reduced by a
window per file. No file is ever read by a single task on purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.session import scratch_dir


def qualified_root(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path`` as file-source metadata reports it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def numbered_lines(spark: SparkSession, root: str) -> DataFrame:
    """``(file, line_no, line)`` for every line of every file under ``root``.

    ``file`` is the path relative to ``root`` (e.g. ``dumps/crawl-000-00017.txt``).
    Files are read recursively; Spark's ``_SUCCESS`` and hidden files are skipped.
    """
    prefix = qualified_root(spark, root) + "/"
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .text(root)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    # Stored once: the text is read a single time, and the positions can't change between uses.
    stored = scratch_dir(spark, "text-lines")
    raw.write.parquet(stored)
    raw = spark.read.schema(raw.schema).parquet(stored)
    blocks = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = raw.join(offsets, ["_path", "_block"])
    file_name = F.when(
        F.startswith(F.col("_path"), F.lit(prefix)), F.substring(F.col("_path"), len(prefix) + 1, 1 << 30)
    ).otherwise(F.col("_path"))
    return numbered.select(
        file_name.alias("file"),
        (F.col("_before") + F.col("_row") - F.col("_first")).alias("line_no"),
        "line",
    )
