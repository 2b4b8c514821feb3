"""Streaming jobs give the same tables whatever the micro-batch boundaries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linkrank.operators import profile, tables
from linkrank.plans import link_streams
from linkrank.streaming import feeds, rerank


@pytest.fixture(scope="module")
def feed_dir(spark, tables_root, tmp_path_factory):
    """The odd copy of web_links split into several files, one micro-batch each."""
    src = os.path.join(tables_root, "odd", "web_links.parquet")
    if not os.path.exists(src):
        pytest.skip("odd tables missing")
    out = str(tmp_path_factory.mktemp("feed"))
    links = spark.read.parquet(src)
    links.repartition(4).write.mode("overwrite").parquet(out)
    return out, links


def test_dedupe_counts_every_arrival(spark, feed_dir, workdir):
    folder, links = feed_dir
    stream = feeds.read_feed(spark, folder, links.schema, "*.parquet", max_files=1)
    feeds.run_to_end(feeds.dedupe_links(stream, f"{workdir}/t", f"{workdir}/c"))
    got = feeds.deduped_link_table(spark, f"{workdir}/t")
    want = links.groupBy(*tables.LINK_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert len(os.listdir(f"{workdir}/t/log")) >= 4


def test_restart_from_checkpoint_adds_nothing(spark, feed_dir, workdir):
    folder, links = feed_dir
    for _ in range(2):
        stream = feeds.read_feed(spark, folder, links.schema, "*.parquet", max_files=2)
        feeds.run_to_end(feeds.count_in_links(stream, f"{workdir}/t", f"{workdir}/c"))
    got = {r.id: r.in_links for r in feeds.in_link_table(spark, f"{workdir}/t").collect()}
    want = {r.dst: r["count"] for r in links.where("dst is not null").groupBy("dst").count().collect()}
    assert got == want


def test_daily_counts_split_late_rows(spark, feed_dir, workdir):
    folder, links = feed_dir
    stream = feeds.read_feed(spark, folder, links.schema, "*.parquet", max_files=1)
    for q in feeds.daily_links(stream, f"{workdir}/o", f"{workdir}/c"):
        feeds.run_to_end(q)
    got = feeds.daily_link_table(spark, f"{workdir}/o")
    assert got.agg(F.sum("on_time") + F.sum("late")).first()[0] == links.count()


def test_url_upserts_ignore_arrival_order(spark, tables_root, workdir):
    nodes = spark.read.parquet(os.path.join(tables_root, "odd", "web_nodes.parquet"))
    late_first, early = nodes.where("decl_seq % 2 = 0"), nodes.where("decl_seq % 2 = 1")
    a = tables.merge_current_urls(spark, f"{workdir}/a", late_first)
    a = tables.merge_current_urls(spark, f"{workdir}/a", early)
    b = tables.merge_current_urls(spark, f"{workdir}/b", nodes)
    va, vb = tables.current_urls_view(a), tables.current_urls_view(b)
    assert va.exceptAll(vb).count() == 0 and vb.exceptAll(va).count() == 0


def test_rerank_last_refresh_equals_batch(spark, feed_dir, workdir):
    folder, links = feed_dir
    stream = feeds.read_feed(spark, folder, links.schema, "*.parquet", max_files=2)
    feeds.run_to_end(rerank.rerank_on_arrival(spark, stream, f"{workdir}/o", f"{workdir}/c"))
    from linkrank.operators.graph import link_rows
    from linkrank.operators.link_rank import rank_links

    batch = {r.id: r.rank for r in rank_links(spark, link_rows(links), 0.85, 5, 0.0).ranks.collect()}
    got = {r.id: r.rank for r in rerank.latest_ranking(spark, f"{workdir}/o").collect()}
    assert got.keys() == batch.keys()
    assert all(abs(got[k] - batch[k]) < 1e-9 for k in got)


def test_tables_may_be_folders_of_part_files(spark, feed_dir, tmp_path):
    _, links = feed_dir
    links.repartition(3).write.parquet(f"{tmp_path}/web_links.parquet")
    got = link_streams.stream_in_link_counts(spark, str(tmp_path)).select("id", "in_links")
    want = links.where("dst IS NOT NULL").groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_links"))
    assert got.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_estimated_linkers_are_close_and_exact_for_few(spark, tables_root):
    links = spark.read.parquet(os.path.join(tables_root, "sf0.1", "web_links.parquet"))
    exact = profile.in_link_counts(links).select("id", F.col("linking_pages").alias("exact"))
    off = F.abs(F.col("linking_pages") - F.col("exact"))
    both = profile.distinct_linkers_estimate(links).join(exact, "id")
    assert both.count() == exact.count()
    assert both.where((off > 0.05 * F.col("exact")) | ((F.col("exact") <= 40) & (off > 0))).count() == 0
