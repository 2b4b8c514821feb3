"""Sectioned graph text files, the rank-state text format and the ranking text sink."""

from __future__ import annotations

import os

import pytest

from rank_helpers import as_dict, links_df
from linkrank.operators.link_rank import rank_links
from linkrank.plans import dump_files
from linkrank.plans.pipeline import rank_pages
from linkrank.sources import graph_text
from linkrank.sources.text_lines import numbered_lines


def write_files(root, files: dict[str, str]) -> str:
    for name, text in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(text)
    return root


def sample_file() -> str:
    # The five-node sample: four node lines end in a space, no newline at the end.
    nodes = [f"{i} http://example.com/{i}" + (" " if i < 5 else "") for i in range(1, 6)]
    edges = ["1 2", "1 3", "2 1", "2 4", "3 2", "5 2", "5 3", "5 4", "5 1"]
    return "\n".join(["5 9", *nodes, *edges])


def edges_of(spark, root):
    return sorted((r.src, r.dst) for r in graph_text.read_edges(graph_text.read_graph_lines(spark, root)).collect())


def test_sample_file_sections(spark, workdir):
    root = write_files(workdir, {"g/sample.txt": sample_file()})
    lines = graph_text.read_graph_lines(spark, root)
    assert [tuple(r) for r in graph_text.read_graph_header(lines).collect()] == [("g/sample.txt", 5, 9)]
    urls = {r.id: r.url for r in graph_text.read_nodes(lines).collect()}
    assert urls == {i: f"http://example.com/{i}" for i in range(1, 6)}
    assert len(edges_of(spark, root)) == 9


def test_wrong_edge_counts_are_positional(spark, workdir):
    root = write_files(workdir, {"a.txt": "2 1\n1 a\n2 b\n1 2\n2 1\njunk\n", "b.txt": "2 5\n1 a\n2 b\n1 2\n"})
    lines = graph_text.read_graph_lines(spark, root)
    got = sorted((r.file, r.src, r.dst) for r in graph_text.read_edges(lines).collect())
    assert got == [("a.txt", 1, 2), ("b.txt", 1, 2)]
    checks = {r.file: r for r in graph_text.check_graph_files(lines).collect()}
    assert checks["a.txt"].ignored_lines == 2 and checks["a.txt"].ok
    assert checks["b.txt"].missing_edges == 4


def test_numeric_urls_repeated_nodes_and_extra_fields(spark, workdir):
    root = write_files(workdir, {"n.txt": "2 1\n1 2\n2 1\n1 2\n", "r.txt": "3 1\n1 a\n1 b\n2 c d\n1 2 9\n"})
    lines = graph_text.read_graph_lines(spark, root)
    nodes = sorted((r.file, r.line_no, r.id, r.url) for r in graph_text.read_nodes(lines).collect())
    assert ("n.txt", 1, 1, "2") in nodes and ("n.txt", 2, 2, "1") in nodes
    latest = {r.id: r.url for r in graph_text.latest_node_urls(graph_text.read_nodes(lines.where("file = 'r.txt'"))).collect()}
    assert latest == {1: "b", 2: "c"}
    assert edges_of(spark, root) == [(1, 2), (1, 2)]


def test_leading_zeros_match_edges(spark, workdir):
    root = write_files(workdir, {"z.txt": "1 1\n01 a\n01 2\n"})
    lines = graph_text.read_graph_lines(spark, root)
    assert [(r.id, r.url) for r in graph_text.read_nodes(lines).collect()] == [(1, "a")]
    assert edges_of(spark, root) == [(1, 2)]


@pytest.mark.parametrize("bad,reason", [("", "blank"), ("1", "fields"), ("1 x", "id"), ("1  2", "id")])
def test_bad_edge_line_fails_naming_file_and_line(spark, workdir, bad, reason):
    root = write_files(workdir, {"bad.txt": f"1 2\n1 a\n1 2\n{bad}\n"})
    lines = graph_text.read_graph_lines(spark, root)
    with pytest.raises(Exception, match="bad.txt at line 3"):
        graph_text.read_edges(lines).collect()
    rows = [tuple(r) for r in graph_text.quarantine_lines(lines).collect()]
    assert rows == [("bad.txt", 3, bad, reason)]
    check = graph_text.check_graph_files(lines).first()
    assert check.first_bad_line == 3 and not check.ok


def test_two_files_pool_their_edges(spark, workdir):
    root = write_files(workdir, {"one.txt": "2 1\n1 a\n2 b\n1 2", "two.txt": "3 2\n1 a\n2 b\n3 c\n1 2\n1 3\n"})
    links = graph_text.union_graph_files(graph_text.read_graph_lines(spark, root))
    ranks = as_dict(rank_links(spark, links, 0.85, 1, 0.0).ranks)
    assert abs(ranks[2] - 0.716666667) < 1e-8 and abs(ranks[3] - 0.433333333) < 1e-8


def test_line_numbers_do_not_depend_on_splits(spark, workdir):
    text = "\n".join(["300 2000"] + [f"{i} http://example.com/p/{i}" for i in range(300)]
                     + [f"{(i * 7) % 300} {(i * 13) % 300}" for i in range(2000)]) + "\n"
    root = write_files(workdir, {"big.txt": text})
    whole = sorted(tuple(r) for r in numbered_lines(spark, root).collect())
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        split = numbered_lines(spark, root)
        assert split.rdd.getNumPartitions() > 1
        assert sorted(tuple(r) for r in split.collect()) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert [r[1] for r in whole] == list(range(len(whole)))


def test_rank_pages_pipeline_outputs(spark, workdir):
    root = write_files(workdir, {"in/sample.txt": sample_file()})
    out = os.path.join(workdir, "out")
    os.makedirs(out)
    with open(os.path.join(out, "notes.txt"), "w") as fh:
        fh.write("keep me")
    ranking = dump_files.rank_dump_files(spark, os.path.join(root, "in"), out)
    got = as_dict(ranking)
    assert abs(got[2] - 0.841091919) < 1e-8
    assert {n for n in os.listdir(out) if n.startswith("ranks")} == {f"ranks{k}" for k in range(6)}
    assert os.path.exists(os.path.join(out, "notes.txt"))
    links = links_df(spark, [(1, 2), (2, 3), (3, 1)])
    urls = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, url string")
    res = rank_pages(spark, links, urls, os.path.join(workdir, "cycle"), 0.85, 5, 0.01)
    assert res.iteration == 1
    assert [r.id for r in res.unresolved.collect()] == [3]
    with pytest.raises(FileExistsError):
        rank_pages(spark, links, urls, os.path.join(workdir, "cycle"), 0.85, 5, 0.01)
    with pytest.raises(Exception, match="no URL for ranked page id 3"):
        rank_pages(spark, links, urls, os.path.join(workdir, "cycle"), overwrite=True, strict_urls=True)
