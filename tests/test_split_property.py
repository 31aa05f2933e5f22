"""The split rule against a plain Python statement of it, on generated text."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlytics.functions.text import split_tokens


def split_like_the_jvm(text: str, sep: str) -> list[str]:
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" _,a\té😀", max_size=12), min_size=1, max_size=20))
def test_split_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    for sep in (" ", "_", ","):
        got = [r.t for r in df.select(split_tokens(F.col("v"), sep).alias("t")).collect()]
        assert got == [split_like_the_jvm(t, sep) for t in texts]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="_ a", max_size=14), min_size=1, max_size=20), st.integers(1, 6))
def test_plain_split_holds_the_same_leading_fields(spark, texts, n):
    from adlytics.functions.text import holds_fields, split_plain

    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select(holds_fields(split_plain(F.col("v"), "_"), n).alias("ok"),
                     split_plain(F.col("v"), "_").alias("plain")).collect()
    for text, row in zip(texts, rows):
        exact = split_like_the_jvm(text, "_")
        assert row.ok == (len(exact) >= n)
        if row.ok:
            assert row.plain[:n] == exact[:n]
