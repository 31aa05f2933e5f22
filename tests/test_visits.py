from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from adlytics.functions.time import existing_date, existing_time
from adlytics.operators.ordered import last_value_before
from adlytics.plans import visits
from tests.oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (visits.session_summary_job, visits.SESSION_SUMMARY_SQL),
    (visits.page_conversion_job, visits.PAGE_CONVERSION_SQL),
    (visits.category_funnel_job, visits.CATEGORY_FUNNEL_SQL),
    (visits.visitor_retention_job, visits.VISITOR_RETENTION_SQL),
    (visits.products_bought_together_job, visits.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (visits.search_success_job, visits.SEARCH_SUCCESS_SQL),
    (visits.unpaid_orders_job, visits.UNPAID_ORDERS_SQL),
])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, which, job, sql):
    assert assert_same(job(spark, f"{data_root}/{which}"), f"{data_root}/{which}", sql) > 0


def test_value_before_crosses_stretches(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), t, rng.choice([None, None, f"v{t}"])) for t in range(300)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "k string, t int, v string").withColumn("part", F.floor(F.col("t") / 20))
    found = {(r.k, r.t): r.before for r in last_value_before(frame, ["k"], "part", ["t"], "v", "before").collect()}
    last, expected = {}, {}
    for k, t, v in sorted(rows, key=lambda r: r[1]):
        expected[k, t] = last.get(k)
        last[k] = v or last.get(k)
    assert found == expected


def _visit(spark, rows):
    """Log lines made up for the test, from (session, page, time, click, orders, pays)."""
    lines = ["_".join(["2026-03-02", "7", s, page, t, "null", click, "-1", orders, "null", pays, "null", "3"]) for s, page, t, click, orders, pays in rows]
    return spark.createDataFrame([(line,) for line in lines], "line string")


def test_reloads_and_hours_without_a_line_add_no_visit(spark):
    none = ("-1", "null", "null")
    lines = _visit(spark, [("s", "A", "2026-03-02 01:59:59", *none), ("s", "A", "2026-03-02 01:59:59", *none), ("s", "A", "2026-03-02 05:00:00", *none),
                           ("s", "B", "2026-03-02 05:00:01", *none), ("s", "A", "2026-03-03 00:00:00", *none), ("t", "A", "2026-03-02 00:00:00", *none)])
    found = {(r.from_page, r.to_page): (r.moves, r.from_visits) for r in visits.page_conversion(lines).collect()}
    assert found == {("A", "B"): (1, 3), ("B", "A"): (1, 1)}


def test_funnel_needs_the_steps_in_order(spark):
    lines = _visit(spark, [
        ("a", "1", "2026-03-02 00:00:05", "7", "null", "null"), ("a", "1", "2026-03-02 00:00:01", "-1", "7", "null"),  # order before the click
        ("b", "1", "2026-03-02 00:00:05", "7", "null", "null"), ("b", "1", "2026-03-02 00:00:05", "-1", "7,8", "null"), ("b", "1", "2026-03-02 00:00:04", "-1", "null", "7"),
        ("c", "1", "2026-03-02 00:00:05", "7", "null", "null"), ("c", "1", "2026-03-02 00:00:06", "-1", "7", "null"), ("c", "1", "2026-03-02 00:00:07", "-1", "null", "7"),
        ("d", "1", "2026-03-02 00:00:05", "9", "null", "null"),
    ])
    found = {r.category: (r.clicked, r.ordered, r.paid, r.pay_rate) for r in visits.category_funnel(lines).collect()}
    assert found == {"7": (3, 2, 1, 0.5), "9": (1, 0, 0, None)}


def test_only_existing_dates_and_times_count(spark):
    texts = ["2024-02-29 23:59:59", "2023-02-29 00:00:00", "2024-02-29 24:00:00", "2024-2-29 00:00:00", "2024-02-29 00:00:00\n", "2024-02-29T00:00:00", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(existing_time(F.col("t")).alias("t"), existing_date(F.substring("t", 1, 10)).alias("d")).collect()
    assert [r.t is not None for r in rows] == [True] + [False] * 6
    assert [r.d for r in rows][:4] == [dt.date(2024, 2, 29), None, dt.date(2024, 2, 29), None]


def test_search_success_reads_the_log_twice_at_most(spark, medium):
    plan = visits.search_success_job(spark, medium)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") <= 2


def test_one_of_equal_rows_is_kept(spark):
    rows = spark.createDataFrame([("a", 0, 1, "x"), ("a", 0, 2, None), ("a", 0, 2, None), ("a", 1, 11, None)], "k string, part int, t int, v string")
    found = last_value_before(rows, ["k"], "part", ["t"], "v", "before", once=True).collect()
    assert sorted((r.t, r.before) for r in found) == [(1, None), (2, "x"), (11, "x")]


def test_session_lines_are_dealt_before_they_are_sorted(spark, medium):
    plan = visits.session_summary_job(spark, medium)._jdf.queryExecution().optimizedPlan().toString()
    assert "RebalancePartitions" in plan
