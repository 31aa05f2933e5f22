from __future__ import annotations

import random

import pytest

from adlytics.operators.quantiles import exact_quantile
from adlytics.plans import billing, fire, words
from tests.oracle import assert_same
from tests.streams import BASE_MS


@pytest.mark.parametrize("job, sql", [
    (billing.billable_clicks_job, billing.BILLABLE_CLICKS_SQL),
    (billing.ban_batches_job, billing.BAN_BATCHES_SQL),
    (billing.ad_reach_job, billing.AD_REACH_SQL),
    (billing.click_alerts_job, billing.CLICK_ALERTS_SQL),
    (fire.response_report_job, fire.RESPONSE_REPORT_SQL),
    (words.word_relevance_job, words.WORD_RELEVANCE_SQL),
])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, which, job, sql):
    assert_same(job(spark, f"{data_root}/{which}"), f"{data_root}/{which}", sql)


def test_clicks_are_barred_repeated_or_billable(spark, medium):
    rows = billing.billable_clicks_job(spark, medium).collect()
    assert rows and all(r.clicks == r.barred + r.repeats + r.billable for r in rows)


def test_ban_falls_in_the_interval_of_the_thirtieth_arrival(spark):
    # Clicks made up for the test: (user, ad, arrival in ms); the event day is the same for all.
    clicks = [("u", "A", i * 100) for i in range(29)] + [("u", "B", 50)] * 5 + [("u", "A", 9000)] + [("v", "A", 1)] * 29 + [("w", "A", 1)] * 40
    feed = spark.createDataFrame([(f"{BASE_MS} North Town {u} {ad}", (BASE_MS + ms)) for u, ad, ms in clicks], "value string, ms bigint") \
        .selectExpr("value", "timestamp_millis(ms) AS record_ts")
    rows = billing.ban_batches(feed, spark.createDataFrame([("w",)], "userid string")).selectExpr("userid", "unix_millis(batch_start) AS ms").collect()
    assert [(r.userid, r.ms - BASE_MS) for r in rows] == [("u", 9000)]


@pytest.mark.parametrize("percent", [1, 50, 90, 100])
def test_quantile_is_exact(spark, percent):
    rng = random.Random(percent)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, 0.5, 1.5, rng.uniform(-3, 3), rng.uniform(1, 1.4)])) for _ in range(400)] + [("none", None)]
    found = {r.k: r.q for r in exact_quantile(spark.createDataFrame(rows, "k string, v double"), "k", "v", percent, "q").collect()}
    expected = {}
    for key in ["a", "b", None]:
        values = sorted(v for k, v in rows if k == key and v is not None)
        expected[key] = values[-(-len(values) * percent // 100) - 1]
    assert found == expected
