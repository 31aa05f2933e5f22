from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlytics.functions.text import first_char, split_tokens
from adlytics.operators import keyed, layout, reshape
from adlytics.plans import actions, ads, words
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job, sql",
    [
        (actions.flatten_mixed_job, actions.FLATTEN_MIXED_SQL),
        (ads.sum_of_partition_max_job, ads.SUM_OF_PARTITION_MAX_SQL),
        (words.zip_by_position_job, words.ZIP_BY_POSITION_SQL),
    ],
)
def test_matches_sql(spark, medium, job, sql):
    assert_same(job(spark, medium), medium, sql)


def test_split_literal_cases(spark):
    df = spark.createDataFrame([("a  b ",), ("",), (" ",), (" a",), ("a\tb",), (None,)], "v string")
    got = [r.t for r in df.select(split_tokens(F.col("v"), " ").alias("t")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "a"], ["a\tb"], None]


def test_first_char_is_a_code_point(spark):
    df = spark.createDataFrame([("héllo",), ("😀x",), ("",)], "v string")
    assert [r.c for r in df.select(first_char(F.col("v")).alias("c")).collect()] == ["h", "😀", None]


def test_flatten_mixed(spark):
    df = spark.createDataFrame([(None, ["x", "y", "x"]), ("z", None), (None, []), (None, None)],
                               "s string, a array<string>")
    mixed = df.select(reshape.mixed_value(F.col("s"), F.col("a")).alias("m"))
    assert [r.item for r in reshape.flatten_mixed(mixed, "m").collect()] == ["x", "y", "x", "z"]


def test_fold_and_partition_max_literal_cases(spark):
    df = spark.createDataFrame([("u", 10, 0), ("u", 7, 1), ("u", 30, 1), ("v", 20, 0), ("v", 19, 0)],
                               "k string, v int, b int")
    got = {r.k: r.total for r in keyed.sum_of_partition_max(df, "k", "v", F.col("b")).collect()}
    assert got == {"u": 40, "v": 20}
    neg = spark.createDataFrame([("a", -5, 0), ("a", -2, 0)], "k string, v int, b int")
    assert keyed.sum_of_partition_max(neg, "k", "v", F.col("b")).collect()[0].total == 0


def test_last_match_lookup_and_zero_default(spark):
    lookup = spark.createDataFrame([("a", 4, 1), ("a", 9, 2)], "k string, v bigint, pos int")
    probe = spark.createDataFrame([("a",), ("z",)], "k string")
    reduced = keyed.last_match_lookup(lookup, "k", "v", "pos")
    out = keyed.lookup_or_zero(probe, "k", reduced, "k", "v", "v")
    assert sorted((r.k, r.v) for r in out.collect()) == [("a", 9), ("z", 0)]


def test_cogroup_literal_case(spark):
    a = spark.createDataFrame([("left", 2), ("both", 7), ("both", 3)], "k string, x int")
    b = spark.createDataFrame([("both", 11), ("right", 5)], "k string, y int")
    got = {r.k: (r.xs, r.ys) for r in keyed.cogroup_lists(a, "k", "x", b, "k", "y", "k", "xs", "ys").collect()}
    assert got == {"left": ([2], []), "both": ([3, 7], [11]), "right": ([], [5])}


def test_zip_rejects_unequal_lengths(spark):
    a = spark.range(3).withColumnRenamed("id", "i")
    b = spark.range(4).withColumnRenamed("id", "j")
    with pytest.raises(ValueError):
        keyed.zip_by_position(a, ["i"], b, ["j"])
    pairs = keyed.zip_by_position(a, ["i"], spark.range(3).withColumnRenamed("id", "j"), [F.desc("j")])
    assert sorted((r.position, r.left_i, r.right_j) for r in pairs.collect()) == [(0, 0, 2), (1, 1, 1), (2, 2, 0)]


def test_layout_operators(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "v int").repartition(2)
    assert layout.bucket_max(df, "v", F.when(F.col("v") <= 2, 0).otherwise(1)).orderBy("bucket") \
        .select("max").collect() == [(2,), (4,)]
    cities = spark.createDataFrame([("Oslo",), ("Lima",), ("Lima",), ("Rome",)], "k string")
    routed = layout.route_by_rule(cities, "k", {"Lima": 0, "Oslo": 1}, 2)
    got = sorted((r.k, r.partition, r.pid) for r in layout.tag_partition(routed).collect())
    assert got == [("Lima", 0, 0), ("Lima", 0, 0), ("Oslo", 1, 1), ("Rome", 2, 2)]


def test_union_padded_keeps_duplicates_and_fills_zero(spark):
    clicks = spark.createDataFrame([("7", 1), ("7", 1)], "category string, clicks bigint")
    orders = spark.createDataFrame([("8", 2)], "category string, orders bigint")
    out = reshape.union_padded(clicks, orders)
    assert sorted(tuple(r) for r in out.collect()) == [("7", 1, 0), ("7", 1, 0), ("8", 0, 2)]



@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-3, 3))),
                max_size=40))
def test_sorted_value_lists_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, v int")
    got = {r.k: r.vs for r in keyed.sorted_value_lists(df, ["k"], "v", "vs").collect()}
    want: dict = {}
    for k, v in rows:
        want.setdefault(k, [])
        if v is not None:
            want[k].append(v)
    assert got == {k: sorted(vs) for k, vs in want.items()}
