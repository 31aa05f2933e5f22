from __future__ import annotations

import pytest

from adlytics.streaming import backfills as b
from tests.oracle import assert_same

CASES = [
    (b.ad_click_ingest_job, b.AD_CLICK_INGEST_SQL),
    (b.stream_kafka_source_job, b.STREAM_KAFKA_SOURCE_SQL),
    (b.exclude_listed_clicks_job, b.EXCLUDE_LISTED_CLICKS_SQL),
    (b.running_value_count_job, b.RUNNING_VALUE_COUNT_SQL),
    (b.tumbling_ad_count_job, b.TUMBLING_AD_COUNT_SQL),
    (b.sliding_ad_count_job, b.SLIDING_AD_COUNT_SQL),
    (b.topic_batch_word_count_job, b.TOPIC_BATCH_WORD_COUNT_SQL),
    (b.ad_daily_counts_job, b.AD_DAILY_COUNTS_SQL),
    (b.ad_click_trend_job, b.AD_CLICK_TREND_SQL),
    (b.ad_blacklist_job, b.AD_BLACKLIST_SQL),
    (b.ad_blacklist_counts_job, b.AD_BLACKLIST_COUNTS_SQL),
    (b.ad_blacklist_counts_job, b.AD_BLACKLIST_COUNTS_SQL),
    (b.stream_join_job, b.STREAM_JOIN_SQL),
    (b.stream_replay_job, b.STREAM_REPLAY_SQL),
    (b.ad_click_sessions_job, b.AD_CLICK_SESSIONS_SQL),
    (b.ad_shop_traffic_job, b.AD_SHOP_TRAFFIC_SQL),
]


@pytest.mark.parametrize("job, sql", CASES)
def test_matches_sql(spark, medium, job, sql):
    assert_same(job(spark, medium), medium, sql)


@pytest.mark.parametrize("job, sql", CASES[:3] + CASES[7:10] + CASES[14:])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    folder = f"{data_root}/odd"
    assert_same(job(spark, folder), folder, sql)
