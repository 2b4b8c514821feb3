"""A search index from the words of link texts to the pages that the links point to."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.ordering import with_place

# Characters with the Unicode property White_Space.
WHITE_SPACE = r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
BUCKETS = 256


def _composed(text: Column) -> Column:
    """The text in composed form (NFC). Spark has no function for it, so Python composes the
    texts that hold other than ASCII characters; all others stay in the JVM."""

    @F.pandas_udf("string")
    def compose(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")

    return F.coalesce(compose(F.when(text.rlike(r"[^\x00-\x7F]"), text)), text)


def anchor_words(links: DataFrame) -> DataFrame:
    """``(word, id, linking_pages)`` from links ``(src, dst, anchor)``.

    Words are runs without white space, lower-cased and composed. Each word, target and
    linking page count once, however often they recur. A page that very many others link to
    with one word is reduced in every task before rows are moved.
    """
    # Equal texts of one link are met very often, so they go before the words are taken apart.
    texts = links.where("dst IS NOT NULL AND anchor IS NOT NULL").select("src", "dst", F.lower("anchor").alias("text"))
    words = texts.distinct().select(
        "src", F.col("dst").alias("id"), F.explode(F.array_distinct(F.split(_composed(F.col("text")), WHITE_SPACE))).alias("word")
    )
    return (
        words.where("word <> ''").distinct().groupBy("word", "id").agg(F.count(F.lit(1)).alias("linking_pages"))
    )


def write_search_index(words: DataFrame, ranks: DataFrame, path: str) -> DataFrame:
    """Write ``(word, place, id, rank, linking_pages)`` to ``path``, best pages of a word first.

    ``place`` goes by rank rounded to 9 decimals, then id. Rows lie in a folder per bucket of
    words, sorted by word and place: :func:`pages_for_word` opens one bucket and skips all
    row groups without the word. A word that very many pages share is split over several files.
    """
    ranked = words.join(ranks.select("id", "rank"), "id")
    placed = with_place(ranked, [F.round("rank", 9).desc(), F.col("id").asc()], keys=["word"])
    order = ["bucket", "word", "place"]
    placed.withColumn("bucket", _bucket(F.col("word"))).repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy(
        "bucket"
    ).parquet(path)
    return read_search_index(placed.sparkSession, path)


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def read_search_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("word string, place bigint, id bigint, rank double, linking_pages bigint, bucket int").parquet(path)


def pages_for_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The pages of one word, best first; only files that can hold the word are read."""
    word = unicodedata.normalize("NFC", word.lower())
    found = read_search_index(spark, path).where((F.col("bucket") == _bucket(F.lit(word))) & (F.col("word") == word))
    return found.drop("bucket").orderBy("place")
