"""Small builders shared by the tests."""

from __future__ import annotations


def links_df(spark, pairs):
    return spark.createDataFrame([(int(a), int(b)) for a, b in pairs], "src bigint, dst bigint")


def as_dict(df, key="id", value="rank"):
    return {r[key]: r[value] for r in df.collect()}
