"""Restarting runs from their own saves, and ranking text files once per submitted run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from linkrank.operators.link_rank import rank_links
from linkrank.plans import dump_files
from rank_helpers import as_dict, links_df

PAIRS = [(1, 2), (1, 3), (2, 1), (2, 4), (3, 2), (5, 2), (5, 3), (5, 4), (5, 1), (5, 1)]
SETTINGS = "run_id string, damping double, max_iter int, min_diff double"


def first_states(spark):
    lists = {}
    for a, b in PAIRS:
        lists.setdefault(a, []).append(b)
    rows = [(run, 0, i, 1.0, out) for run in ("a", "b") for i, out in lists.items()]
    return spark.createDataFrame(rows, "run_id string, iteration int, id bigint, rank double, outlinks array<bigint>")


def test_submitted_runs_keep_their_own_output(spark, workdir):
    os.makedirs(f"{workdir}/in")
    edges = "\n".join(f"{a} {b}" for a, b in PAIRS)
    open(f"{workdir}/in/good.txt", "w").write(f"1 {len(PAIRS)}\n1 ignored.example\n{edges}\n")
    open(f"{workdir}/in/bad.txt", "w").write("0 2\n1 2\n\n")  # deliberately malformed
    runs = [("x", 0.85, 5, 0.0), ("y", 0.85, 2, 0.0), ("z", 1.5, 5, 0.0)]
    urls = spark.createDataFrame([(1, "http://one.example/"), (2, None)], "id bigint, url string")
    submitted = spark.createDataFrame([(*r, "in") for r in runs], SETTINGS + ", input_path string")
    rank = lambda table, **kw: dump_files.rank_submitted_runs(spark, f"{workdir}/in", table, urls, f"{workdir}/out", **kw)
    got = rank(submitted)
    for name, k in (("x", 5), ("y", 2)):
        want = as_dict(rank_links(spark, links_df(spark, PAIRS), 0.85, k, 0.0).ranks)
        assert as_dict(got.where(F.col("run_id") == name)) == pytest.approx(want, abs=1e-12)
        lines = [r.value.split("\t") for r in spark.read.text(f"{workdir}/out/{name}/ranking").collect()]
        assert [float(r) for r, _ in lines] == pytest.approx(sorted(want.values(), reverse=True), abs=1e-12)
        assert spark.read.parquet(f"{workdir}/out/{name}/trace").count() == k
    report = f"{workdir}/out/reports/{os.listdir(f'{workdir}/out/reports')[0]}"
    assert [tuple(r) for r in spark.read.parquet(f"{report}/refused-runs").collect()] == [("z", "damping")]
    assert [tuple(r) for r in spark.read.parquet(f"{report}/bad-files").collect()] == [("bad.txt", 2)]
    with pytest.raises(FileExistsError):
        rank(submitted)
    other = os.stat(f"{workdir}/out/y/ranking").st_mtime_ns
    rank(submitted.where("run_id = 'x'"), overwrite=True)
    assert os.stat(f"{workdir}/out/y/ranking").st_mtime_ns == other
