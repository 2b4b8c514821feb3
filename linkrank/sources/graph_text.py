"""Sectioned graph text files: line 0 ``N M``, then N node lines ``id url``, then M edge
lines ``src dst``; anything after is ignored. Position alone decides a line's section.

Everything here works on numbered lines ``(file, line_no, line)``, as produced by
:func:`linkrank.sources.text_lines.numbered_lines`, so it does not matter how the files
were split for reading. Each file's header is found by its own line 0, never by the
first line a task happens to see. Fields are separated by single spaces; fields after
the second are ignored; ids are decimal integers with optional leading zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import is_integer, to_id
from linkrank.sources.text_lines import numbered_lines

SECTIONS = ("header", "node", "edge", "ignored")


def read_graph_lines(spark: SparkSession, root: str) -> DataFrame:
    """Numbered lines of every graph file under ``root``: ``(file, line_no, line)``."""
    return numbered_lines(spark, root)


def _fields(line: Column) -> Column:
    return F.split(line, " ", -1)


def header_fields(lines: DataFrame) -> DataFrame:
    """``(file, n_nodes, n_edges, header_ok)`` from line 0 of each file (nulls if malformed)."""
    head = lines.where(F.col("line_no") == 0).select("file", _fields(F.col("line")).alias("f"))
    a, b = F.get(F.col("f"), 0), F.get(F.col("f"), 1)
    ok = is_integer(a) & is_integer(b)
    return head.select(
        "file",
        F.when(ok, to_id(a)).alias("n_nodes"),
        F.when(ok, to_id(b)).alias("n_edges"),
        ok.alias("header_ok"),
    )


def read_graph_header(lines: DataFrame) -> DataFrame:
    """``(file, n_nodes, n_edges)``; a header that is not two integers fails naming its file."""
    head = header_fields(lines)
    check = F.when(
        ~F.col("header_ok"), F.raise_error(F.concat(F.lit("malformed graph header in file "), F.col("file")))
    )
    return head.select("file", F.coalesce(check, F.col("n_nodes")).alias("n_nodes"), "n_edges")


def sectioned_lines(lines: DataFrame) -> DataFrame:
    """Lines with their file's counts and ``section`` in header/node/edge/ignored.

    Files with a malformed header have only the header section; their other lines are
    ``ignored``. The header table has one row per file and is joined on ``file``.
    """
    head = header_fields(lines)
    joined = lines.join(head, "file", "left")
    n, m, k = F.col("n_nodes"), F.col("n_edges"), F.col("line_no")
    section = (
        F.when(k == 0, "header")
        .when(n.isNull(), "ignored")
        .when(k <= n, "node")
        .when(k <= n + m, "edge")
        .otherwise("ignored")
    )
    return joined.withColumn("section", section)


def line_fault(section: Column, line: Column) -> Column:
    """Why a header, node or edge line is malformed, or null: 'blank', 'fields' or 'id'.

    Header and edge lines need two integer fields, node lines an integer first field.
    Extra fields and trailing spaces are not faults; ignored lines never are.
    """
    f = _fields(line)
    first_ok = is_integer(F.get(f, 0))
    both_ok = first_ok & is_integer(F.get(f, 1))
    id_ok = F.when(section == "node", first_ok).otherwise(both_ok)
    return (
        F.when(section == "ignored", F.lit(None).cast("string"))
        .when(line == "", "blank")
        .when(F.size(f) < 2, "fields")
        .when(~id_ok, "id")
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """``(file, line_no, line, reason)`` for every malformed header, node or edge line."""
    faults = sectioned_lines(lines).withColumn("reason", line_fault(F.col("section"), F.col("line")))
    return faults.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")


def check_graph_files(lines: DataFrame) -> DataFrame:
    """Per file: declared and found counts, ignored lines and the first malformed line."""
    s = sectioned_lines(lines).withColumn("reason", line_fault(F.col("section"), F.col("line")))
    sec = F.col("section")
    per_file = s.groupBy("file").agg(
        F.first("n_nodes", ignorenulls=True).alias("n_nodes"),
        F.first("n_edges", ignorenulls=True).alias("n_edges"),
        F.count(F.when(sec == "node", 1)).alias("node_lines"),
        F.count(F.when(sec == "edge", 1)).alias("edge_lines"),
        F.count(F.when(sec == "ignored", 1)).alias("ignored_lines"),
        F.min(F.when(F.col("reason").isNotNull(), F.col("line_no"))).alias("first_bad_line"),
    )
    missing = F.greatest(F.col("n_edges") - F.col("edge_lines"), F.lit(0))
    return per_file.select(
        "file",
        "n_nodes",
        "n_edges",
        "node_lines",
        "edge_lines",
        "ignored_lines",
        F.coalesce(missing, F.lit(0)).cast("long").alias("missing_edges"),
        "first_bad_line",
        F.col("first_bad_line").isNull().alias("ok"),
    )


def _strict(value: Column, ok: Column, what: str) -> Column:
    """``value``, or a failure naming the file and line of a ``what`` line for which ``ok`` is false.

    The section is part of the expression: Spark may evaluate it before other sections are filtered out.
    """
    message = F.concat(
        F.lit(f"malformed {what} line in file "), F.col("file"), F.lit(" at line "), F.col("line_no").cast("string")
    )
    return F.when((F.col("section") == what) & ~ok, F.raise_error(message)).otherwise(value)


def read_nodes(lines: DataFrame, strict: bool = True) -> DataFrame:
    """``(file, line_no, id, url)`` for node lines; ``url`` is the second field verbatim.

    A URL ends at its first space. ``strict`` fails naming the file and line when the id
    is not an integer; otherwise such lines are skipped.
    """
    nodes = sectioned_lines(lines).where(F.col("section") == "node")
    f = _fields(F.col("line"))
    first = F.get(f, 0)
    ok = is_integer(first)
    if not strict:
        nodes = nodes.where(ok)
    ident = _strict(to_id(first), ok, "node") if strict else to_id(first)
    return nodes.select("file", "line_no", ident.alias("id"), F.get(f, 1).alias("url"))


def read_edges(lines: DataFrame, strict: bool = True) -> DataFrame:
    """``(file, line_no, src, dst)`` for edge lines, at most ``M`` per file.

    Lines past the edge section are ignored and fewer than ``M`` edge lines is accepted.
    ``strict`` fails naming the file and line of a malformed edge line; otherwise malformed lines are skipped.
    """
    edges = sectioned_lines(lines).where(F.col("section") == "edge")
    f = _fields(F.col("line"))
    a, b = F.get(f, 0), F.get(f, 1)
    ok = is_integer(a) & is_integer(b)
    if not strict:
        edges = edges.where(ok)
        return edges.select("file", "line_no", to_id(a).alias("src"), to_id(b).alias("dst"))
    return edges.select(
        "file", "line_no", _strict(to_id(a), ok, "edge").alias("src"), to_id(b).alias("dst")
    )


def well_formed_files(lines: DataFrame) -> DataFrame:
    """``(file)`` for files without any malformed header, node or edge line."""
    return check_graph_files(lines).where("ok").select("file")


def union_graph_files(lines: DataFrame) -> DataFrame:
    """Edges of all well-formed files as one link list ``(src, dst)``, ids shared."""
    kept = lines.join(well_formed_files(lines), "file", "left_semi")
    return read_edges(kept).select("src", "dst")


def latest_node_urls(nodes: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``(keys, id, url)``: per id, the URL of its node line with the greatest (file, line_no)."""
    return nodes.groupBy(*keys, "id").agg(F.max_by("url", F.struct("file", "line_no")).alias("url"))
