from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adlytics.plans import ads
from adlytics.streaming.sources import publish_record_files
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job, sql",
    [
        (ads.top_ads_by_area_job, ads.TOP_ADS_BY_AREA_SQL),
        (ads.ad_daily_counts_batch_job, ads.AD_DAILY_COUNTS_BATCH_SQL),
        (ads.ad_blacklist_batch_job, ads.AD_BLACKLIST_BATCH_SQL),
        (ads.user_ad_daily_counts_job, ads.USER_AD_DAILY_COUNTS_SQL),
        (ads.lookup_stored_counts_job, ads.LOOKUP_STORED_COUNTS_SQL),
        (ads.click_publish_job, ads.CLICK_PUBLISH_SQL),
        (ads.partition_profile_job, ads.PARTITION_PROFILE_SQL),
        (ads.partition_max_job, ads.PARTITION_MAX_SQL),
        (ads.partition_select_job, ads.PARTITION_SELECT_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, which, job, sql):
    medium = f"{data_root}/{which}"
    assert_same(job(spark, medium), medium, sql)


def test_parse_matches_sql_and_quarantines(spark, medium, scratch):
    lines = spark.read.parquet(f"{medium}/ad_click_file.parquet")
    result = ads.parse_ad_clicks_with_rejects(lines, f"{scratch}/clicks")
    assert_same(result.accepted, medium, ads.PARSE_AD_CLICKS_SQL)
    assert result.rejected_rows > 0
    assert result.accepted_rows + result.rejected_rows == lines.count()


def _lines(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "line string")


def test_literal_parsing_cases(spark):
    # Click lines made up for the test, several deliberately malformed.
    rows = ads.parse_ad_clicks(_lines(spark, [
        "86400 North Town u1 A",        # valid, one day after the epoch
        "86400 North Town u1 A extra",  # extra tokens are ignored
        "86400  North Town u1",         # doubled space: empty area token, 5 tokens
        "abc North Town u1 A",          # non-numeric time
        "86400 North Town u1",          # four tokens
        "",
        "86400 North Town u1 A\r",      # carriage return stays in the ad id
    ])).collect()
    got = [(r.ts.replace(tzinfo=None) if r.ts.tzinfo else r.ts, r.area, r.ad_id) for r in rows]
    assert len(got) == 4
    assert ("", "u1") == (rows[2].area, rows[2].ad_id)
    assert rows[3].ad_id == "A\r"


def test_top_ads_ties_break_by_ad(spark):
    lines = [f"1 West c u {ad}" for ad in ("m", "k", "z", "k", "q", "z", "z", "m", "q")]
    rows = ads.top_ads_by_area(_lines(spark, lines)).orderBy("rank").collect()
    assert [(r.rank, r.ad_id, r.clicks) for r in rows] == [(1, "z", 3), (2, "k", 2), (3, "m", 2)]


def test_blacklist_threshold_is_inclusive(spark):
    day = 86400 * 20000
    lines = [f"{day} a c u30 X"] * 30 + [f"{day} a c u29 X"] * 29 + \
            [f"{day} a c u2 X"] * 29 + [f"{day} a c u2 Y"] * 29
    rows = ads.ad_blacklist_batch(ads.file_clicks(_lines(spark, lines))).collect()
    assert [(r.userid, r.max_clicks) for r in rows] == [("u30", 30)]
    assert rows[0].first_dt == (dt.date(1970, 1, 1) + dt.timedelta(days=20000)).isoformat()


def test_click_records_round_trip(spark):
    clicks = ads.parse_ad_clicks(_lines(spark, ["1700000000 Área Köln 42 7"]))
    rec = ads.click_records(clicks).collect()[0]
    assert rec.key is None
    assert rec.value.split(" ") == ["1700000000000", "Área", "Köln", "42", "7"]


def test_published_records_parse_back_to_the_same_clicks(spark, medium):
    lines = spark.read.parquet(f"{medium}/ad_click_file.parquet")
    clicks = ads.parse_ad_clicks(lines)
    records = ads.click_records(clicks)
    back = ads.tag_clicks(records, "value", ads.MILLIS).where("valid").select(*ads.CLICK_COLUMNS)
    spaced = clicks.where(F.concat_ws("", *[F.col(c) for c in ads.CLICK_COLUMNS[1:]]).contains(" "))
    assert spaced.count() == 0
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, clicks.collect()))


def test_extreme_times_and_line_breaks_are_rejected(spark):
    values = ["-9223372036854775808 area city 1 2", "1772409600000\n area city 1 2", "1772409600000 area city 1 2"]
    rows = ads.feed_clicks(spark.createDataFrame([(v,) for v in values], "value string")).collect()
    assert [r.epoch_ms for r in rows] == [1772409600000]


def test_published_offsets_go_on_after_earlier_ones(spark, scratch):
    for values in (["a", "b"], ["c"]):
        publish_record_files(spark.createDataFrame([(v,) for v in values], "value string").coalesce(1), f"{scratch}/topic")
    rows = spark.read.parquet(f"{scratch}/topic").collect()
    assert sorted((r.kafka_partition, r.record_offset, r.value) for r in rows) == [(0, 0, "a"), (0, 1, "b"), (0, 2, "c")]
