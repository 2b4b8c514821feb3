"""Merged tables: only changed buckets are rewritten, and broken or repeated merges change nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linkrank.operators import merged_table, tables


def _add(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def _batch(spark, *rows):
    return spark.createDataFrame(rows, "k long, n long")


def _rows(spark, root):
    return {r.k: r.n for r in merged_table.read(spark, root).collect()}


def test_a_merge_rewrites_only_the_buckets_it_changes(spark, workdir):
    merged_table.merge(spark, workdir, _batch(spark, *[(k, 1) for k in range(100)], (None, 5)), ["k"], _add, buckets=8)
    before = merged_table.last_commit(spark, workdir)
    merged_table.merge(spark, workdir, _batch(spark, (7, 2), (7, 3)), ["k"], _add)
    after = merged_table.last_commit(spark, workdir)
    assert set(before.folders) == set(range(8)) and after.buckets == 8
    assert sum(before.folders[b] != after.folders[b] for b in range(8)) == 1
    assert _rows(spark, workdir) == {**dict.fromkeys(range(100), 1), None: 5, 7: 6}


def test_a_batch_delivered_again_is_left_out(spark, workdir):
    for delivery in [("a", 0), ("a", 1), ("a", 1), ("a", 0), ("b", 0), None]:
        merged_table.merge(spark, workdir, _batch(spark, (1, 1)), ["k"], _add, delivery=delivery, buckets=2)
    assert _rows(spark, workdir) == {1: 4}


def test_a_merge_that_broke_off_changes_nothing(spark, workdir):
    merged_table.merge(spark, workdir, _batch(spark, (1, 1)), ["k"], _add, buckets=2)

    def fail(rows):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        merged_table.merge(spark, workdir, _batch(spark, (1, 1)), ["k"], _add, fail)
    os.makedirs(f"{workdir}/log/1/_temporary")  # a list whose write was stopped
    assert _rows(spark, workdir) == {1: 1}
    merged_table.merge(spark, workdir, _batch(spark, (1, 1), (2, 1)), ["k"], _add)
    assert _rows(spark, workdir) == {1: 2, 2: 1}


def test_an_empty_batch_makes_an_empty_table(spark, workdir):
    assert merged_table.read(spark, workdir) is None
    merged_table.merge(spark, workdir, _batch(spark), ["k"], _add, delivery=("a", 0))
    assert _rows(spark, workdir) == {}
    merged_table.merge(spark, workdir, _batch(spark, (3, 1)), ["k"], _add, delivery=("a", 1))
    assert _rows(spark, workdir) == {3: 1}


def test_link_sightings_do_not_depend_on_batches(spark, tables_root, workdir):
    links = spark.read.parquet(os.path.join(tables_root, "odd", "web_links.parquet"))
    for i in (2, 0, 1):
        batch = links.where(F.pmod(F.hash("src", "anchor"), F.lit(3)) == i)
        parts = tables.merge_link_observations(spark, f"{workdir}/a", batch, ("feed", {2: 0, 0: 1, 1: 2}[i]))
    whole = links.where("dst IS NOT NULL").groupBy("src", "dst").agg(
        F.min("seen_at"), F.max("seen_at"), F.count(F.lit(1)), F.expr("count(DISTINCT struct(anchor, seen_at, ingested_at))")
    )
    assert parts.count() > 0 and parts.exceptAll(whole).count() == 0 and whole.exceptAll(parts).count() == 0
