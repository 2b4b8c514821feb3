"""Groups spelling variants of words by a scan of the sorted vocabulary.

Two words are near if one inserted, deleted or replaced character turns one into the other. The
vocabulary is sorted, and the edit distances of a listed word to all others are computed character by
character. Only three cells of a row can be within one edit (the band), and neighbours in the list
share the rows of their common prefix. Words that are more than one edit from a prefix leave the
computation there. Once none is left, the whole range with that prefix is skipped.

One edit leaves the first or the last three characters of a word of seven or more as they are. So the
words are dealt into cells by their first characters, scanned, and once more by their last, reversed.
Cells are of bounded size: very frequent beginnings are split and their parts compared two by two.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.session import scratch_dir

#: Characters at each end of which one edit leaves at least one end whole.
KEY = 3
CELL_WORDS = 8192
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, one row each, padded with zeros; and the words' lengths."""
    lengths = np.array([len(w) for w in words], np.int64)
    width = int(lengths.max(initial=0)) + 3
    return np.array(words, dtype=f"<U{width}").view(np.uint32).reshape(len(words), width), lengths


def near_pairs(listed: list[str], others: list[str]) -> Iterator[tuple[int, int]]:
    """Positions in ``listed`` (sorted) and ``others`` of words exactly one edit apart."""
    if not listed or not others:
        return
    letters, lengths = _letters(others)
    size = len(others)
    # After d characters of a listed word: who is left, and their distances to d-1, d and d+1 characters.
    rows = [(np.arange(size), np.full(size, 2, np.int8), np.zeros(size, np.int8), np.ones(size, np.int8))]
    before, i = "", 0
    while i < len(listed):
        word = listed[i]
        del rows[len(commonprefix((before, word))) + 1 :]
        before = word
        for d in range(len(rows) - 1, len(word)):
            left, short, even, long = rows[-1]
            c = ord(word[d])
            own = letters[left]
            new_short = np.minimum(short + (own[:, d - 1] != c), even + 1)
            new_even = np.minimum(np.minimum(even + (own[:, d] != c), long + 1), new_short + 1)
            new_long = np.minimum(long + (own[:, d + 1] != c), new_even + 1) if d + 1 < own.shape[1] else new_even + 1
            keep = np.minimum(np.minimum(new_short, new_even), new_long) <= 1
            rows.append((left[keep], new_short[keep], new_even[keep], new_long[keep]))
            if not len(rows[-1][0]):
                # Nobody is within one edit of this prefix, so all words that begin with it are skipped.
                i = bisect_left(listed, word[: d + 1] + chr(0x10FFFF), i)
                break
            if d + 3 > own.shape[1]:
                # Longer than every other word by more than one character.
                i += 1
                break
        else:
            left, *band = rows[-1]
            for more, distance in zip((-1, 0, 1), band):
                for j in left[(distance == 1) & (lengths[left] == len(word) + more)].tolist():
                    yield i, j
            i += 1


def _pairs(words: DataFrame, size: int, reverse: bool) -> DataFrame:
    """``(word, near, near_n)`` for words with equal beginnings, or (``reverse``) only equal endings."""
    spelled = words.withColumn("spelled", F.reverse("word") if reverse else F.col("word"))
    cell = F.pmod(F.xxhash64(F.left("spelled", F.lit(KEY))), F.lit(max(size // CELL_WORDS, 1)))
    dealt = spelled.withColumn("cell", cell)
    parts = dealt.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / F.lit(2 * CELL_WORDS)).cast("int").alias("parts"))
    mine = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    placed = (
        dealt.join(parts, "cell")
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns({"low": F.least("mine", "other"), "high": F.greatest("mine", "other")})
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("spelled", ignore_index=True)
        listed = rows[rows["mine"] == rows["low"]].reset_index(drop=True)
        others = rows[rows["mine"] == rows["high"]].reset_index(drop=True)
        found = np.array(list(near_pairs(listed["spelled"].tolist(), others["spelled"].tolist())), np.int64).reshape(-1, 2)
        a, b = listed.iloc[found[:, 0]], others.iloc[found[:, 1]]
        out = [pd.DataFrame({"word": b["word"].to_numpy(), "near": a["word"].to_numpy(), "near_n": a["n"].to_numpy()})]
        if len(rows) and rows["low"].iloc[0] != rows["high"].iloc[0]:
            out.append(pd.DataFrame({"word": a["word"].to_numpy(), "near": b["word"].to_numpy(), "near_n": b["n"].to_numpy()}))
        pairs = pd.concat(out, ignore_index=True)
        alike = pairs["word"].str[:KEY] == pairs["near"].str[:KEY]
        return pairs[~alike if reverse else alike]

    return placed.groupBy("cell", "low", "high").applyInPandas(compare, "word string, near string, near_n long")


def group_variants(words: DataFrame, factor: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for a vocabulary ``(word, n)`` of distinct words.

    ``form`` is the word's most frequent near word (the first in code-point order among equals), if it
    is at least ``factor`` times as frequent; else null. ``root`` is where following forms leads, the
    word itself without one. Words must have seven characters or more; ``n`` is never null. An empty
    vocabulary gives no rows.
    """
    spark = words.sparkSession

    def saved(df: DataFrame, name: str) -> tuple[DataFrame, int]:
        path, seen = scratch_dir(spark, name), Observation()
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        return spark.read.schema(df.schema).parquet(path), seen.get["rows"]

    words, size = saved(words.select("word", "n"), "vocabulary")
    pairs = _pairs(words, size, False).unionByName(_pairs(words, size, True))
    # The most frequent comes first, and the smallest of equals.
    nearest = pairs.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word"))).alias("top"),
    )
    common = F.coalesce(-F.col("top.less") >= factor * F.col("n"), F.lit(False))
    found, _ = saved(
        words.join(nearest, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, F.col("top.word")).alias("form"), F.when(common, -F.col("top.less")).alias("form_n"),
        ),
        "forms",
    )
    # Each round follows twice as many forms. Counts rise with every form, so there is no circle.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left")
        roots, _ = saved(moved.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def lower_ascii(text: Column) -> Column:
    return F.translate(text, CAPITALS, CAPITALS.lower())


def words_with_slips(documents: DataFrame, every: int = 31) -> DataFrame:
    """``(word)``: all runs of Latin letters in the texts, with typing slips put into some.

    In about one of ``every`` words, as a checksum of document and word decides, one letter is missing.
    A corpus of clean texts thus shows how well variants are found. Null texts have no words; words of
    documents without an id stay as they are.
    """
    runs = F.regexp_extract_all("text", F.lit(r"[A-Za-zÀ-ÿ]+"), F.lit(0))
    words = documents.select("doc_id", F.explode(runs).alias("run")).select("doc_id", lower_ascii(F.col("run")).alias("word"))
    mark = words.withColumn("mark", F.expr("crc32(CAST(concat(doc_id, ':', word) AS BINARY))"))
    cut = "concat(left(word, CAST(mark % length(word) AS INT)), substr(word, CAST(mark % length(word) AS INT) + 2))"
    return mark.select(F.expr(f"IF(mark % {int(every)} = 0, {cut}, word)").alias("word"))


def vocabulary(words: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """``(word, n)`` of words with at least ``shortest`` characters that occur at least ``least`` times."""
    counts = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least)
