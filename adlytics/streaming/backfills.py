"""Stream jobs run as backfills over a folder of tables.

Each runner streams the ``ad_click_feed`` table (or ``text_lines``) through its
job with a fresh checkpoint and fresh outputs below the session's checkpoint
folder, waits until everything available is processed, and returns the job's
final output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.plans.ads import FEED_CLICKS_SQL
from adlytics.plans.sqlparts import duck_split
from adlytics.plans.visits import TIMED_LINES_SQL
from adlytics.session import new_work_dir
from adlytics.streaming import jobs, traffic
from adlytics.streaming.changelog import ChangelogTable
from adlytics.streaming.replay import replay_datasets, stage_datasets
from adlytics.streaming.sources import read_line_files, read_record_files, subscribe
from adlytics.tables import read_table, table_path


FILES_PER_BATCH = 1000  # a stopped backfill repeats at most the work on so many files


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_record_files(spark, table_path(folder, "ad_click_feed"), FILES_PER_BATCH)


def ad_click_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed click table of the feed (valid records, duplicates kept); rejects go to a quarantine."""
    root = new_work_dir(spark, "ad-click-ingest")
    jobs.finish(jobs.ingest_clicks(_records(spark, folder), f"{root}/clicks", f"{root}/checkpoint"))
    return jobs.ingested(spark, f"{root}/clicks")


def stream_kafka_source_job(spark: SparkSession, folder: str, topic: str = "ad-clicks") -> DataFrame:
    """Every record of the topic, captured once with its partition, offset and arrival time."""
    root = new_work_dir(spark, "topic-capture")
    records = subscribe(spark, topic, path=table_path(folder, "ad_click_feed"), max_files_per_trigger=FILES_PER_BATCH)
    jobs.finish(jobs.capture_records(records, f"{root}/records", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/records")


def exclude_listed_clicks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed clicks of the feed without users on the stored black list."""
    root = new_work_dir(spark, "exclude-listed")
    out = ChangelogTable(f"{root}/clicks", ["kafka_partition", "record_offset"],
                         "kafka_partition INT, record_offset BIGINT, ts TIMESTAMP, area STRING, "
                         "city STRING, user_id STRING, ad_id STRING")
    black_list = table_path(folder, "black_list")
    jobs.finish(jobs.exclude_listed_clicks(
        _records(spark, folder), lambda s: s.read.parquet(black_list), out, f"{root}/checkpoint"
    ))
    return out.all_rows(spark)


def running_value_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative count per distinct record value, kept in the state store."""
    root = new_work_dir(spark, "value-counts")
    out = ChangelogTable(f"{root}/counts", ["value"], "value STRING, count BIGINT")
    jobs.finish(jobs.running_value_count(_records(spark, folder), out, f"{root}/checkpoint"))
    return out.current(spark)


_WINDOW_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, ad_id STRING, clicks BIGINT"


def tumbling_ad_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per ad in 6-second windows of arrival time."""
    root = new_work_dir(spark, "tumbling")
    out = ChangelogTable(f"{root}/counts", ["window_start", "ad_id"], _WINDOW_SCHEMA)
    jobs.finish(jobs.tumbling_ad_count(_records(spark, folder), out, f"{root}/checkpoint"))
    return out.totals(spark)


def sliding_ad_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per ad in 60-second event-time windows sliding every 10 seconds."""
    root = new_work_dir(spark, "sliding")
    panes = ChangelogTable(f"{root}/panes", ["window_start", "ad_id"], _WINDOW_SCHEMA)
    jobs.finish(jobs.sliding_ad_count(_records(spark, folder), panes, f"{root}/checkpoint"))
    return jobs.sliding_windows(panes.totals(spark))


def topic_batch_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts within each 3-second arrival interval of the topic."""
    root = new_work_dir(spark, "batch-words")
    out = ChangelogTable(f"{root}/counts", ["batch_start", "word"],
                         "batch_start TIMESTAMP, word STRING, count BIGINT")
    jobs.finish(jobs.batch_word_count(_records(spark, folder), out, f"{root}/checkpoint"))
    return out.totals(spark)


def ad_daily_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored daily totals per (dt, area, city, ad) after merging the feed's clicks."""
    root = new_work_dir(spark, "daily-counts")
    table = jobs.daily_counts_table(f"{root}/area_city_ad_count")
    stored = read_table(spark, folder, "ad_count_snapshot")
    jobs.finish(jobs.ad_daily_counts(_records(spark, folder), stored, table, f"{root}/checkpoint"))
    return table.totals(spark)


def ad_click_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """The final recent-click snapshot: bucket times and clicks of the last 60 seconds."""
    root = new_work_dir(spark, "trend")
    recent = ChangelogTable(f"{root}/recent", ["bucket_ms"], "bucket_ms BIGINT, clicks BIGINT")
    jobs.finish(jobs.ad_click_trend(_records(spark, folder), recent, f"{root}/snapshot", f"{root}/checkpoint"))
    return jobs.read_trend(spark, f"{root}/snapshot")


def ad_click_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's ad clicks in sessions that end after 30 minutes without a click."""
    root = new_work_dir(spark, "click-sessions")
    parts = traffic.session_parts_table(f"{root}/parts")
    jobs.finish(traffic.ad_click_sessions(_records(spark, folder), parts, f"{root}/checkpoint"))
    return traffic.click_sessions(parts.all_rows(spark))


def ad_shop_traffic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ad clicks beside shop visits and orders in intervals of ten minutes, from two streams."""
    root = new_work_dir(spark, "ad-shop-traffic")
    ads, shop = traffic.ad_traffic_table(f"{root}/ads"), traffic.shop_traffic_table(f"{root}/shop")
    lines = read_line_files(spark, table_path(folder, "visit_log"), FILES_PER_BATCH)
    running = [traffic.ad_traffic(_records(spark, folder), ads, f"{root}/ads-checkpoint"), traffic.shop_traffic(lines, shop, f"{root}/shop-checkpoint")]
    for query in running:
        jobs.finish(query)
    return traffic.traffic_side_by_side(ads.all_rows(spark), shop.all_rows(spark))


def ad_blacklist_job(spark: SparkSession, folder: str, threshold: int = 30) -> DataFrame:
    """The final black list: stored users plus users the stream banned at the threshold."""
    root = new_work_dir(spark, "blacklist")
    tables = jobs.BlacklistTables.at(root)
    stored = read_table(spark, folder, "black_list")
    jobs.finish(jobs.ad_blacklist(
        _records(spark, folder), stored, tables, f"{root}/checkpoint", threshold,
        load_stored=lambda session: read_table(session, folder, "black_list"),
    ))
    return tables.final_black_list(spark)


def ad_blacklist_counts_job(spark: SparkSession, folder: str, threshold: int = 30) -> DataFrame:
    """Click totals per day, user and ad of all users who are not banned.

    A banned user's totals stop at the batch of the ban, which depends on how
    the feed is cut into batches, so they are left out.
    """
    root = new_work_dir(spark, "blacklist-counts")
    tables = jobs.BlacklistTables.at(root)
    stored = read_table(spark, folder, "black_list")
    jobs.finish(jobs.ad_blacklist(
        _records(spark, folder), stored, tables, f"{root}/checkpoint", threshold,
        load_stored=lambda session: read_table(session, folder, "black_list"),
    ))
    return tables.user_ad_count.current(spark).join(tables.final_black_list(spark), "userid", "left_anti").select("dt", "userid", "adid", "count")


def stream_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated deliveries of a value within one 3-second arrival window, each
    joined to the window's first delivery of that value."""
    root = new_work_dir(spark, "repeated-deliveries")
    table = jobs.deliveries_table(f"{root}/deliveries")
    jobs.finish(jobs.log_deliveries(_records(spark, folder), table, f"{root}/checkpoint"))
    deliveries = table.all_rows(spark)
    return jobs.join_deliveries(deliveries, deliveries)


def stream_transform_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per ad within each micro-batch, computed by a plain batch transform."""
    root = new_work_dir(spark, "per-batch")
    out = ChangelogTable(f"{root}/counts", ["batch_id", "ad_id"], "batch_id BIGINT, ad_id STRING, clicks BIGINT")

    def per_batch_clicks(batch: DataFrame) -> DataFrame:
        clicks = jobs.stream_clicks(batch)
        return clicks.groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicks"))

    jobs.finish(jobs.transform_batches(_records(spark, folder), per_batch_clicks, out, f"{root}/checkpoint"))
    return out.all_rows(spark)


def stream_replay_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replays the text files of ``text_lines`` one file per trigger, in path order."""
    root = new_work_dir(spark, "replay")
    stage_datasets(read_table(spark, folder, "text_lines"), "path", f"{root}/staged")
    out = ChangelogTable(f"{root}/out", ["path", "line_no"],
                         "path STRING, line_no INT, line STRING, batch_id BIGINT")
    jobs.finish(replay_datasets(spark, f"{root}/staged", "path STRING, line_no INT, line STRING", out,
                                f"{root}/checkpoint"))
    return out.all_rows(spark)


# ---- SQL statements of the results -----------------------------------------

AD_CLICK_INGEST_SQL = f"""WITH {FEED_CLICKS_SQL}
SELECT kafka_partition, record_offset, record_ts AT TIME ZONE 'UTC' AS record_ts, ts,
       (DATE '1970-01-01' + (epoch_ms // 86400000)::INTEGER) AS dt, area, city, user_id, ad_id
FROM typed"""

STREAM_KAFKA_SOURCE_SQL = """
SELECT topic, kafka_partition, record_offset, record_ts AT TIME ZONE 'UTC' AS record_ts, value
FROM ad_click_feed WHERE topic = 'ad-clicks'"""

EXCLUDE_LISTED_CLICKS_SQL = f"""WITH {FEED_CLICKS_SQL}
SELECT kafka_partition, record_offset, ts, area, city, user_id, ad_id FROM typed t
WHERE NOT EXISTS (SELECT 1 FROM black_list b WHERE b.userid = t.user_id)"""

RUNNING_VALUE_COUNT_SQL = "SELECT value, count(*)::BIGINT AS count FROM ad_click_feed GROUP BY value"

TUMBLING_AD_COUNT_SQL = f"""WITH {FEED_CLICKS_SQL},
w AS (SELECT (epoch_ms(record_ts) // 6000) * 6000 AS s, ad_id FROM typed)
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 6000) * 1000) AS window_end,
       ad_id, count(*)::BIGINT AS clicks
FROM w GROUP BY s, ad_id"""

SLIDING_AD_COUNT_SQL = f"""WITH {FEED_CLICKS_SQL},
w AS (SELECT (epoch_ms // 10000) * 10000 - unnest([0, 10000, 20000, 30000, 40000, 50000]) AS s, ad_id
      FROM typed)
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 60000) * 1000) AS window_end,
       ad_id, count(*)::BIGINT AS clicks
FROM w GROUP BY s, ad_id"""

TOPIC_BATCH_WORD_COUNT_SQL = f"""WITH
words AS (SELECT (epoch_ms(record_ts) // 3000) * 3000 AS s, unnest({duck_split('value', ' ')}) AS word
          FROM ad_click_feed WHERE value IS NOT NULL)
SELECT make_timestamp(s * 1000) AS batch_start, word, count(*)::BIGINT AS count FROM words GROUP BY s, word"""

AD_DAILY_COUNTS_SQL = f"""WITH {FEED_CLICKS_SQL},
feed AS (SELECT dt, area, city, ad_id AS adid, count(*)::BIGINT AS n FROM typed GROUP BY 1, 2, 3, 4)
SELECT coalesce(s.dt, f.dt) AS dt, coalesce(s.area, f.area) AS area, coalesce(s.city, f.city) AS city,
       coalesce(s.adid, f.adid) AS adid, (coalesce(s.count, 0) + coalesce(f.n, 0))::BIGINT AS count
FROM ad_count_snapshot s FULL OUTER JOIN feed f
  ON s.dt = f.dt AND s.area = f.area AND s.city = f.city AND s.adid = f.adid"""

AD_CLICK_TREND_SQL = f"""WITH {FEED_CLICKS_SQL},
b AS (SELECT (epoch_ms // 10000) * 10000 AS bucket, count(*)::BIGINT AS clicks FROM typed GROUP BY 1)
SELECT strftime(make_timestamp(bucket * 1000), '%Y-%m-%d %H:%M:%S') AS time, clicks FROM b
WHERE bucket >= (SELECT max(bucket) FROM b) + 10000 - 60000"""

AD_BLACKLIST_SQL = f"""WITH {FEED_CLICKS_SQL},
daily AS (SELECT user_id, dt, ad_id, count(*) AS n FROM typed t
          WHERE NOT EXISTS (SELECT 1 FROM black_list b WHERE b.userid = t.user_id) GROUP BY 1, 2, 3)
SELECT userid, 'stored' AS origin FROM black_list
UNION ALL
SELECT DISTINCT user_id AS userid, 'stream' AS origin FROM daily WHERE n >= 30"""

AD_BLACKLIST_COUNTS_SQL = f"""WITH {FEED_CLICKS_SQL}
SELECT dt, user_id AS userid, ad_id AS adid, count(*)::BIGINT AS count FROM typed t
WHERE user_id NOT IN (SELECT userid FROM black_list UNION ALL SELECT user_id FROM typed GROUP BY dt, user_id, ad_id HAVING count(*) >= 30)
GROUP BY 1, 2, 3"""

STREAM_JOIN_SQL = """WITH
d AS (SELECT (epoch_ms(record_ts) // 3000) * 3000 AS s, value, kafka_partition AS p, record_offset AS o
      FROM ad_click_feed WHERE value IS NOT NULL),
f AS (SELECT s, value, min({'p': p, 'o': o}) AS first FROM d GROUP BY s, value)
SELECT make_timestamp(d.s * 1000) AS window_start, d.value, first.p AS first_partition, first.o AS first_offset,
       d.p AS second_partition, d.o AS second_offset
FROM d JOIN f USING (s, value) WHERE NOT (d.p = first.p AND d.o = first.o)"""

STREAM_REPLAY_SQL = """
SELECT path, line_no, line, (dense_rank() OVER (ORDER BY path) - 1)::BIGINT AS batch_id FROM text_lines"""

AD_CLICK_SESSIONS_SQL = f"""WITH {FEED_CLICKS_SQL},
p AS (SELECT *, lag(epoch_ms) OVER (PARTITION BY user_id ORDER BY epoch_ms) AS before FROM typed),
s AS (SELECT *, sum(CASE WHEN before IS NULL OR epoch_ms - before >= 1800000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY epoch_ms ROWS UNBOUNDED PRECEDING) AS n FROM p)
SELECT user_id, min(ts) AS started, max(ts) AS ended, count(*)::BIGINT AS clicks, count(DISTINCT ad_id)::BIGINT AS ads
FROM s GROUP BY user_id, n"""

AD_SHOP_TRAFFIC_SQL = f"""WITH {FEED_CLICKS_SQL}, {TIMED_LINES_SQL},
a AS (SELECT epoch_ms // 600000 AS k, count(*) AS ad_clicks FROM typed GROUP BY 1),
s AS (SELECT epoch_ms(ts) // 600000 AS k, count(DISTINCT session_id) AS sessions, count(*) FILTER (click = '-1' AND orders <> 'null') AS orders FROM timed GROUP BY 1)
SELECT make_timestamp(k * 600000000) AS started, coalesce(ad_clicks, 0)::BIGINT AS ad_clicks,
       coalesce(sessions, 0)::BIGINT AS sessions, coalesce(orders, 0)::BIGINT AS orders FROM a FULL OUTER JOIN s USING (k)"""
