"""Tables of keyed rows that grow by merging batches and rewrite only what a batch changes.

The rows lie in a fixed number of buckets by their keys. A merge reads and rewrites the buckets that its
batch falls into, then commits a list of where every bucket's current rows lie::

    <root>/data/<merge>/rows/bucket=<b>      rows of the buckets that one merge changed
    <root>/data/<merge>/summary/bucket=<b>   what is derived from them, if the table has a summary
    <root>/log/<number>                      one row: the folder of each bucket, and the last batch of each writer

Readers see the last complete list, so a merge that broke off changes nothing, and the next one starts from
the same rows. A batch that is delivered again is told by its number and left out. One writer merges at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkrank.session import list_names

BUCKETS = 64
_COMMIT = "buckets int, folders map<int,string>, batches map<string,bigint>, rows string, summary string"


@dataclass
class Commit:
    """One state of a table: each bucket's folder, each writer's last batch and the columns."""

    number: int = -1
    buckets: int = BUCKETS
    folders: dict[int, str] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    columns: dict[str, StructType] = field(default_factory=dict)

    def read(self, spark: SparkSession, root: str, part: str, buckets: Sequence[int] | None = None) -> DataFrame:
        """Rows of the given buckets, or of all."""
        wanted = self.folders if buckets is None else self.folders.keys() & set(buckets)
        paths = [f"{root}/data/{self.folders[b]}/{part}/bucket={b}" for b in sorted(wanted)]
        reader = spark.read.schema(self.columns[part])
        return reader.parquet(*paths) if paths else spark.createDataFrame([], self.columns[part])


def last_commit(spark: SparkSession, root: str) -> Commit | None:
    """The table's current state; None if nothing was ever merged. Lists that were not completed are skipped."""
    for number in sorted((int(n) for n in list_names(spark, f"{root}/log")), reverse=True):
        for r in spark.read.schema(_COMMIT).parquet(f"{root}/log/{number}").collect():
            columns = {part: StructType.fromJson(json.loads(r[part])) for part in ("rows", "summary") if r[part]}
            return Commit(number, r.buckets, r.folders, r.batches, columns)
    return None


def merge(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    summarise: Callable[[DataFrame], DataFrame] | None = None,
    delivery: tuple[str, int] | None = None,
    buckets: int = BUCKETS,
) -> None:
    """Merge ``batch``, which has the table's columns, into the table at ``root``.

    ``combine`` turns old and new rows together into the table's rows. It must not matter in which order
    batches come, and rows that belong together must agree in ``keys``. ``summarise`` derives a second
    table from the rows, again within equal ``keys``. ``delivery`` names the writer and numbers its batch;
    a number up to the writer's last one is skipped. ``buckets`` counts for a new table only: take enough
    for one bucket to stay a few hundred megabytes.
    """
    last = last_commit(spark, root) or Commit(buckets=buckets)
    if delivery and delivery[1] <= last.batches.get(delivery[0], -1):
        return
    bucket = F.pmod(F.hash(*keys), F.lit(last.buckets))
    changed = [r[0] for r in batch.select(bucket).distinct().collect()]  # at most one number a bucket
    old = last.read(spark, root, "rows", changed) if last.columns else batch.limit(0)
    name = uuid.uuid4().hex

    def write(rows: DataFrame, part: str) -> DataFrame:
        path = f"{root}/data/{name}/{part}"
        rows.withColumn("bucket", bucket).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        return Commit(folders=dict.fromkeys(changed, name), columns={part: rows.schema}).read(spark, root, part)

    rows = write(combine(batch.unionByName(old)), "rows")
    summary = write(summarise(rows), "summary") if summarise else None
    state = (
        last.buckets,
        last.folders | dict.fromkeys(changed, name),
        last.batches | (dict([delivery]) if delivery else {}),
        rows.schema.json(),
        summary.schema.json() if summary else None,
    )
    # One row in one file, which appears whole or not at all. A list that broke off keeps its number.
    numbers = [int(n) for n in list_names(spark, f"{root}/log")]
    spark.createDataFrame([state], _COMMIT).coalesce(1).write.parquet(f"{root}/log/{max(numbers, default=-1) + 1}")


def read(spark: SparkSession, root: str, part: str = "rows") -> DataFrame | None:
    """The table's current rows or its ``summary``; None if nothing was ever merged."""
    last = last_commit(spark, root)
    return last.read(spark, root, part) if last else None
