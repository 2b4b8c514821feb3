"""Jobs built on the ranking against their reference SQL, and edge cases on small graphs."""

from __future__ import annotations

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from linkrank.operators import search_index, variants
from linkrank.operators.hubs import hubs_and_authorities
from linkrank.operators.reach import click_depths
from linkrank.operators.related import related_pages
from linkrank.plans import link_insight
from rank_helpers import as_dict, links_df
from sql_oracle import compare

JOBS = [
    (link_insight.anchor_search_index, link_insight.ANCHOR_SEARCH_INDEX_SQL),
    (link_insight.click_depth, link_insight.CLICK_DEPTH_SQL),
    (link_insight.trusted_rank, link_insight.TRUSTED_RANK_SQL),
    (link_insight.rank_merged_duplicates, link_insight.RANK_MERGED_DUPLICATES_SQL),
    (link_insight.hubs_and_authorities, link_insight.HUBS_AND_AUTHORITIES_SQL),
    (link_insight.related_pages, link_insight.RELATED_PAGES_SQL),
    (link_insight.rank_sources, link_insight.RANK_SOURCES_SQL),
    (link_insight.host_dangling_mass, link_insight.HOST_DANGLING_MASS_SQL),
    (link_insight.hot_source_report, link_insight.HOT_SOURCE_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_job_matches_sql(spark, tables_root, folder, job, sql):
    tables = os.path.join(tables_root, folder)
    assert compare(job(spark, tables), sql, tables) == []


def test_stability_matches_sql(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    assert compare(link_insight.rank_stability_top_k(spark, tables), link_insight.RANK_STABILITY_TOP_K_SQL, tables) == []


def test_search_index_reads_one_word_and_folds_spellings(spark, workdir):
    # Made-up link texts: composed and decomposed accents, other white space, punctuation.
    links = spark.createDataFrame(
        [(1, 9, "Café HOME!"), (2, 9, "café café"), (2, 9, "café"), (3, 8, "CAFÉ"), (3, 8, None),
         (4, None, "café"), (5, 8, "   ")],
        "src bigint, dst bigint, anchor string",
    )
    ranks = spark.createDataFrame([(8, 0.5), (9, 0.5)], "id bigint, rank double")
    path = f"{workdir}/index"
    search_index.write_search_index(search_index.anchor_words(links), ranks, path)
    found = search_index.pages_for_word(spark, path, "Café")
    assert [(r.place, r.id, r.linking_pages) for r in found.collect()] == [(1, 8, 1), (2, 9, 2)]
    assert "PartitionFilters: [isnotnull(bucket" in found._jdf.queryExecution().executedPlan().toString()
    assert {r.word for r in search_index.read_search_index(spark, path).collect()} == {"café", "home!"}


def test_click_depths_follow_long_paths_one_way(spark):
    chain = [(i, i + 1) for i in range(1, 12)] + [(3, 1), (1, 6), (20, 1), (5, 5)]
    starts = spark.createDataFrame([(1,), (30,)], "id bigint")
    want = {1: 0, 30: 0, 2: 1, 6: 1, 3: 2, 7: 2, 4: 3, 8: 3, 5: 4, 9: 4, 10: 5, 11: 6, 12: 7}
    assert as_dict(click_depths(spark, links_df(spark, chain), starts), value="depth") == want


@pytest.mark.parametrize("least,percent", [(1, 34), (3, 50), (2, 100)])
def test_related_pages_equal_all_comparisons(spark, least, percent):
    rng = random.Random(5)
    # Page 0 links to every page. Some pages have the same linkers, some all but one.
    groups = [rng.sample(range(1, 30), rng.randint(1, 8)) for _ in range(12)]
    linkers = {100 + i: {0, *groups[i % 12][i // 12 % 2 :]} for i in range(40)}
    found = related_pages(spark, links_df(spark, [(s, d) for d, ss in linkers.items() for s in ss] * 2), least, percent).collect()
    want = {}
    for a, b in itertools.combinations(linkers, 2):
        common, either = len(linkers[a] & linkers[b]), len(linkers[a] | linkers[b])
        if common >= least and 100 * common >= percent * either:
            want[a, b] = (common, common / either)
    assert len(found) == len(want) and {(r.id, r.related_id): (r.common, r.similarity) for r in found} == want


def test_no_links(spark):
    none = links_df(spark, [])
    trusted = spark.createDataFrame([(2,)], "id bigint")
    assert variants.trusted_ranks(spark, none, trusted).count() == 0
    assert variants.rank_sources(spark, none).count() == 0
    assert related_pages(spark, none).count() == 0
    assert variants.top_k_stability(spark, none, [10], updates=2).count() == 0


def test_trust_of_a_trusted_page_without_links_out(spark):
    links = links_df(spark, [(1, 2), (1, 3), (3, 1)])
    trusted = spark.createDataFrame([(2,)], "id bigint")
    got = {r.id: r.trust for r in variants.trusted_ranks(spark, links, trusted).collect()}
    assert got == pytest.approx({1: 0.0, 2: 0.15, 3: 0.0})


def test_groups_take_the_address_up_to_its_first_space(spark):
    urls = spark.createDataFrame(
        [(1, "http://a.example/ x"), (2, "http://a.example/"), (3, "42"), (4, None), (5, "http://A.example/")], "id bigint, url string"
    )
    links = links_df(spark, [(2, 1), (1, 1), (1, 3), (3, 4), (5, 6)])
    groups = {r.id: (r.group_id, r.url) for r in variants.page_groups(links, urls).collect()}
    a = "http://a.example/"
    assert groups == {1: (1, a), 2: (1, a), 3: (3, None), 4: (4, None), 5: (5, "http://A.example/"), 6: (6, None)}
    merged = variants.merged_ranks(spark, links, variants.page_groups(links, urls), updates=1)
    assert {r.id: (r.pages, round(r.rank, 6)) for r in merged.where(F.col("id") < 4).collect()} == {1: (2, 0.716667), 3: (1, 0.433333)}


def test_hub_scores_do_not_depend_on_how_links_are_spread(spark):
    links = spark.createDataFrame([(1, i) for i in range(2, 9)] + [(i, 9) for i in range(1, 8)] + [(1, 2)], "src bigint, dst bigint")
    whole, spread = ({r.id: (r.hub, r.authority) for r in hubs_and_authorities(spark, links, 3, n).collect()} for n in (100, 2))
    assert whole.keys() == spread.keys()
    for page, scores in whole.items():
        assert spread[page] == pytest.approx(scores)
