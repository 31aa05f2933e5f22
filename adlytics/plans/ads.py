"""Batch jobs over ad-click records.

A click record is ``<epoch time> <area> <city> <user id> <ad id>`` separated by
single spaces: epoch seconds in the batch log file, epoch milliseconds in the
topic feed.  A record is valid when it has at least five tokens and token 0 is
an integer; the jobs read the typed clicks and rank ads, count clicks per day
and find users that click one ad suspiciously often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.functions.text import holds_fields, split_plain
from adlytics.functions.time import (
    MAX_EPOCH_MILLIS,
    MAX_EPOCH_SECONDS,
    epoch_day_string,
    is_integer_text,
)
from adlytics.operators.keyed import sum_of_partition_max
from adlytics.operators.quality import QuarantineResult, write_with_quarantine
from adlytics.operators.ranking import top_n_per_group
from adlytics.plans.sqlparts import duck_is_integer, duck_split
from adlytics.session import new_work_dir
from adlytics.streaming.sources import RECORD_SCHEMA, publish_record_files
from adlytics.tables import read_table

SECONDS = "s"
MILLIS = "ms"
CLICK_COLUMNS = ["ts", "area", "city", "user_id", "ad_id"]


def click_columns(value: Column, unit: str) -> list[Column]:
    """``valid``, ``epoch_ms``, ``ts``, ``dt`` and the four text fields of a record."""
    tokens = split_plain(value, " ")
    first = F.get(tokens, 0)
    number = first.try_cast("bigint")
    limit = MAX_EPOCH_SECONDS if unit == SECONDS else MAX_EPOCH_MILLIS
    valid = F.coalesce(
        holds_fields(tokens, 5) & is_integer_text(first) & number.isNotNull() & number.between(-limit, limit),
        F.lit(False),
    )
    epoch_ms = number * F.lit(1000) if unit == SECONDS else number
    epoch_ms = F.when(valid, epoch_ms)
    return [
        valid.alias("valid"),
        epoch_ms.alias("epoch_ms"),
        F.timestamp_millis(epoch_ms).alias("ts"),
        epoch_day_string(epoch_ms).alias("dt"),
        F.get(tokens, 1).alias("area"),
        F.get(tokens, 2).alias("city"),
        F.get(tokens, 3).alias("user_id"),
        F.get(tokens, 4).alias("ad_id"),
    ]


def tag_clicks(df: DataFrame, value_col: str, unit: str, keep: list[str] | None = None) -> DataFrame:
    """Every record with its parsed fields and a ``valid`` flag."""
    return df.select(*(keep or []), *click_columns(F.col(value_col), unit))


def file_clicks(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid clicks of the batch log (epoch seconds), with ``epoch_ms`` and ``dt``."""
    return tag_clicks(lines, line_col, SECONDS).where("valid").drop("valid")


def feed_clicks(feed: DataFrame, value_col: str = "value") -> DataFrame:
    """Valid clicks of the topic feed (epoch ms), keeping the record position."""
    keep = [c for c in ("kafka_partition", "record_offset", "record_ts") if c in feed.columns]
    return tag_clicks(feed, value_col, MILLIS, keep).where("valid").drop("valid")


def parse_ad_clicks(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed click rows of the valid lines of the batch log."""
    return file_clicks(lines, line_col).select(*CLICK_COLUMNS)


def parse_ad_clicks_with_rejects(lines: DataFrame, path: str, line_col: str = "line") -> QuarantineResult:
    """Writes typed clicks and rejected raw lines below ``path`` in one pass."""
    tagged = tag_clicks(lines, line_col, SECONDS, [line_col]).withColumnRenamed(line_col, "line")
    return write_with_quarantine(tagged, F.col("valid"), CLICK_COLUMNS, ["line"], path)


def top_ads_by_area(lines: DataFrame, n: int = 3, line_col: str = "line") -> DataFrame:
    """The ``n`` most-clicked ads per area (any line with five or more tokens)."""
    tokens = split_plain(F.col(line_col), " ")
    clicks = lines.select(tokens.alias("t")).where(holds_fields(F.col("t"), 5)).select(
        F.get("t", 1).alias("area"), F.get("t", 4).alias("ad_id")
    )
    counts = clicks.groupBy("area", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    ranked = top_n_per_group(counts, ["area"], [F.desc("clicks"), F.asc("ad_id")], n)
    return ranked.select("area", "rank", "ad_id", "clicks")


def daily_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (dt, area, city, ad_id)."""
    return clicks.groupBy("dt", "area", "city", "ad_id").agg(F.count(F.lit(1)).alias("count"))


def user_ad_daily_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (dt, user, ad): the figures the blacklist rule compares."""
    return clicks.groupBy("dt", F.col("user_id").alias("userid"), F.col("ad_id").alias("adid")).agg(
        F.count(F.lit(1)).alias("count")
    )


def ad_blacklist_batch(clicks: DataFrame, threshold: int = 30) -> DataFrame:
    """Users with at least ``threshold`` clicks on one ad in one day.

    ``first_dt`` is the earliest such day and ``max_clicks`` the largest such total.
    """
    over = user_ad_daily_counts(clicks).where(F.col("count") >= threshold)
    return over.groupBy("userid").agg(
        F.min("dt").alias("first_dt"), F.max("count").alias("max_clicks")
    )


def lookup_stored_counts(clicks: DataFrame, stored: DataFrame) -> DataFrame:
    """Each feed group's new clicks, whether a stored total exists, and its value or 0.

    The stored table is keyed by (dt, area, city, adid), so the left join never
    multiplies rows; adaptive execution broadcasts it when it is small.
    """
    groups = clicks.groupBy("dt", "area", "city", F.col("ad_id").alias("adid")).agg(
        F.count(F.lit(1)).alias("new_clicks")
    )
    side = stored.select("dt", "area", "city", "adid", F.col("count").alias("_stored"), F.lit(True).alias("_hit"))
    joined = groups.join(side, ["dt", "area", "city", "adid"], "left")
    return joined.select(
        "dt", "area", "city", "adid", "new_clicks",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("stored"),
        F.coalesce(F.col("_stored"), F.lit(0)).cast("bigint").alias("stored_count"),
    )


def click_records(clicks: DataFrame) -> DataFrame:
    """Clicks encoded as topic records: NULL key, space-separated value in epoch ms."""
    value = F.concat_ws(
        " ", F.unix_millis(F.col("ts")).cast("string"), "area", "city", "user_id", "ad_id"
    )
    return clicks.select(F.lit(None).cast("string").alias("key"), value.alias("value"))


def partition_profile(feed: DataFrame) -> DataFrame:
    """Per topic partition: record count, offset range and arrival-time range."""
    return feed.groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("record_offset").alias("min_offset"),
        F.max("record_offset").alias("max_offset"),
        F.min("record_ts").alias("first_ts"),
        F.max("record_ts").alias("last_ts"),
    )


def partition_max(feed: DataFrame) -> DataFrame:
    """Per topic partition, the latest event time (epoch ms) its records carry."""
    # Token 0 of the plain split is "" wherever the trailing-drop rule has none,
    # and "" is not an integer.
    first = F.get(split_plain(F.col("value"), " "), 0)
    ms = F.when(is_integer_text(first), first.try_cast("bigint"))
    return (
        feed.select("kafka_partition", ms.alias("ms"))
        .where(F.col("ms").isNotNull())
        .groupBy("kafka_partition")
        .agg(F.max("ms").alias("max_event_ms"))
    )


def worst_delay_by_ad(feed: DataFrame) -> DataFrame:
    """Per ad: the worst delivery delay (arrival minus event time, in ms) within
    each topic partition, floored at 0, summed over the partitions."""
    clicks = feed_clicks(feed).select(
        "ad_id", "kafka_partition", (F.unix_millis("record_ts") - F.col("epoch_ms")).alias("delay_ms")
    )
    out = sum_of_partition_max(clicks, "ad_id", "delay_ms", F.col("kafka_partition"))
    return out.withColumnRenamed("total", "total_delay_ms")


def partition_select(feed: DataFrame, p: int = 0) -> DataFrame:
    """All records of one topic partition (the filter reaches the Parquet scan)."""
    return feed.where(F.col("kafka_partition") == F.lit(p)).select(
        "topic", "kafka_partition", "record_offset", "record_ts", "value"
    )


# ---- runners over a folder of tables ---------------------------------------

def _file(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ad_click_file")


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ad_click_feed")


def top_ads_by_area_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` most-clicked ads per area (any line with five or more tokens), over ``ad_click_file``."""
    return top_ads_by_area(_file(spark, folder))


def parse_ad_clicks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parses the log into typed clicks and a quarantine; returns the clicks."""
    return parse_ad_clicks_with_rejects(_file(spark, folder), new_work_dir(spark, "ad-clicks")).accepted


def ad_daily_counts_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per (dt, area, city, ad_id), over ``ad_click_file``."""
    return daily_counts(file_clicks(_file(spark, folder)))


def ad_blacklist_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Users with at least ``threshold`` clicks on one ad in one day, over ``ad_click_file``."""
    return ad_blacklist_batch(file_clicks(_file(spark, folder)))


def user_ad_daily_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per (dt, user, ad): the figures the blacklist rule compares, over ``ad_click_feed``."""
    return user_ad_daily_counts(feed_clicks(_feed(spark, folder)))


def lookup_stored_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed group's new clicks and its stored total or 0, over ``ad_click_feed`` and ``ad_count_snapshot``."""
    return lookup_stored_counts(feed_clicks(_feed(spark, folder)), read_table(spark, folder, "ad_count_snapshot"))


def click_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the clicks of the batch log to a topic of record files and returns what
    the topic then holds (NULL key, epoch-ms value), over ``ad_click_file``."""
    topic = new_work_dir(spark, "topic")
    publish_record_files(click_records(parse_ad_clicks(_file(spark, folder))), topic)
    return spark.read.schema(RECORD_SCHEMA).parquet(topic).select(F.lit(None).cast("string").alias("key"), "value")


def partition_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: record count, offset range and arrival-time range, over ``ad_click_feed``."""
    return partition_profile(_feed(spark, folder))


def partition_max_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition, the latest event time (epoch ms) its records carry, over ``ad_click_feed``."""
    return partition_max(_feed(spark, folder))


def sum_of_partition_max_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad, the worst delivery delay of each topic partition summed over partitions, over ``ad_click_feed``."""
    return worst_delay_by_ad(_feed(spark, folder))


def partition_select_job(spark: SparkSession, folder: str) -> DataFrame:
    """All records of one topic partition (the filter reaches the Parquet scan), over ``ad_click_feed``."""
    return partition_select(_feed(spark, folder))


# ---- SQL statements of the results -----------------------------------------

def clicks_sql(table: str, column: str, to_ms: str) -> str:
    """CTEs ``tokens``, ``clicks`` and ``typed`` parsing click records in SQL."""
    return f"""
tokens AS (SELECT *, {duck_split(column, ' ')} AS t FROM {table}),
clicks AS (
  SELECT *, CAST(t[1] AS BIGINT){to_ms} AS epoch_ms, t[2] AS area, t[3] AS city,
         t[4] AS user_id, t[5] AS ad_id
  FROM tokens WHERE len(t) >= 5 AND {duck_is_integer('t[1]')}),
typed AS (SELECT *, epoch_ms(epoch_ms) AS ts, strftime(epoch_ms(epoch_ms), '%Y-%m-%d') AS dt FROM clicks)"""


_FILE_CLICKS_SQL = clicks_sql("ad_click_file", "line", " * 1000")
FEED_CLICKS_SQL = clicks_sql("ad_click_feed", "value", "")

PARSE_AD_CLICKS_SQL = f"WITH {_FILE_CLICKS_SQL} SELECT ts, area, city, user_id, ad_id FROM typed"

TOP_ADS_BY_AREA_SQL = f"""WITH
tokens AS (SELECT {duck_split('line', ' ')} AS t FROM ad_click_file),
counts AS (SELECT t[2] AS area, t[5] AS ad_id, count(*)::BIGINT AS clicks
           FROM tokens WHERE len(t) >= 5 GROUP BY 1, 2)
SELECT area, rank, ad_id, clicks FROM (
  SELECT *, (row_number() OVER (PARTITION BY area ORDER BY clicks DESC, ad_id))::INTEGER AS rank
  FROM counts) WHERE rank <= 3"""

AD_DAILY_COUNTS_BATCH_SQL = f"""WITH {_FILE_CLICKS_SQL}
SELECT dt, area, city, ad_id, count(*)::BIGINT AS count FROM typed GROUP BY 1, 2, 3, 4"""

AD_BLACKLIST_BATCH_SQL = f"""WITH {_FILE_CLICKS_SQL},
daily AS (SELECT dt, user_id, ad_id, count(*)::BIGINT AS n FROM typed GROUP BY 1, 2, 3)
SELECT user_id AS userid, min(dt) AS first_dt, max(n)::BIGINT AS max_clicks
FROM daily WHERE n >= 30 GROUP BY 1"""

USER_AD_DAILY_COUNTS_SQL = f"""WITH {FEED_CLICKS_SQL}
SELECT dt, user_id AS userid, ad_id AS adid, count(*)::BIGINT AS count FROM typed GROUP BY 1, 2, 3"""

LOOKUP_STORED_COUNTS_SQL = f"""WITH {FEED_CLICKS_SQL},
groups AS (SELECT dt, area, city, ad_id AS adid, count(*)::BIGINT AS new_clicks FROM typed GROUP BY 1, 2, 3, 4)
SELECT g.dt, g.area, g.city, g.adid, g.new_clicks, s.count IS NOT NULL AS stored,
       coalesce(s.count, 0)::BIGINT AS stored_count
FROM groups g LEFT JOIN ad_count_snapshot s
  ON g.dt = s.dt AND g.area = s.area AND g.city = s.city AND g.adid = s.adid"""

CLICK_PUBLISH_SQL = f"""WITH {_FILE_CLICKS_SQL}
SELECT NULL::VARCHAR AS key,
       concat_ws(' ', epoch_ms::VARCHAR, area, city, user_id, ad_id) AS value FROM typed"""

PARTITION_PROFILE_SQL = """
SELECT topic, kafka_partition, count(*)::BIGINT AS records, min(record_offset) AS min_offset,
       max(record_offset) AS max_offset, min(record_ts) AT TIME ZONE 'UTC' AS first_ts,
       max(record_ts) AT TIME ZONE 'UTC' AS last_ts
FROM ad_click_feed GROUP BY 1, 2"""

PARTITION_MAX_SQL = f"""WITH tokens AS (SELECT kafka_partition, {duck_split('value', ' ')}[1] AS t0 FROM ad_click_feed)
SELECT kafka_partition, max(CAST(t0 AS BIGINT)) AS max_event_ms FROM tokens
WHERE {duck_is_integer('t0')} GROUP BY 1"""

PARTITION_SELECT_SQL = """
SELECT topic, kafka_partition, record_offset, record_ts AT TIME ZONE 'UTC' AS record_ts, value
FROM ad_click_feed WHERE kafka_partition = 0"""

SUM_OF_PARTITION_MAX_SQL = f"""WITH {FEED_CLICKS_SQL},
m AS (SELECT ad_id, kafka_partition, greatest(max(epoch_ms(record_ts) - epoch_ms), 0) AS worst
      FROM typed GROUP BY 1, 2)
SELECT ad_id, sum(worst)::BIGINT AS total_delay_ms FROM m GROUP BY 1"""
