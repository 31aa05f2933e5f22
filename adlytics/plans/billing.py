"""What ad clicks are worth: billable clicks, reach, unusual hours, and when fraud is stopped.

All jobs read the clicks of the topic feed (``plans.ads.feed_clicks``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlytics.operators.ranking import top_n_per_group
from adlytics.plans.ads import FEED_CLICKS_SQL, MILLIS, feed_clicks, tag_clicks
from adlytics.tables import read_table

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def billable_clicks(feed: DataFrame, black_list: DataFrame, threshold: int = 30) -> DataFrame:
    """Per day and ad: all clicks, split into those of barred users, repeated deliveries and billable ones.

    A user is barred everywhere who is on the black list or has ``threshold``
    records on one ad in one day.  Records with the same value are one click.
    Deliveries are added up by value, then by day, ad and user, so what follows
    is as small as the number of users who click an ad in a day.
    """
    values = feed.groupBy("value").agg(F.count(F.lit(1)).alias("records"))
    clicks = tag_clicks(values, "value", MILLIS, ["records"]).where("valid")
    users = clicks.groupBy("dt", F.col("ad_id").alias("adid"), "user_id").agg(
        F.sum("records").alias("records"), F.count(F.lit(1)).alias("distinct_clicks"))
    barred = users.where(F.col("records") >= threshold).select("user_id").unionByName(black_list.select(F.col("userid").alias("user_id"))).distinct()
    tagged = users.join(barred.withColumn("_barred", F.lit(True)), "user_id", "left").withColumn("_barred", F.col("_barred").isNotNull())

    def total(column: str, when: str) -> Column:
        return F.sum(F.when(F.expr(when), F.col(column)).otherwise(0))

    return tagged.groupBy("dt", "adid").agg(
        F.sum("records").alias("clicks"), total("records", "_barred").alias("barred"),
        (total("records", "NOT _barred") - total("distinct_clicks", "NOT _barred")).alias("repeats"),
        total("distinct_clicks", "NOT _barred").alias("billable"),
    )


def ban_batches(feed: DataFrame, black_list: DataFrame, threshold: int = 30, interval_ms: int = 3000) -> DataFrame:
    """Per user that reaches ``threshold`` clicks on one ad in one day: the arrival interval in which that happens.

    That is the interval of the click that arrives as number ``threshold``.  Each
    task keeps only so many clicks for each user, ad and day before they are
    shuffled, however many there are.  Users on the black list are left out.
    """
    listed = black_list.select(F.col("userid").alias("user_id"))
    clicks = feed_clicks(feed).select("user_id", "dt", "ad_id", F.unix_millis("record_ts").alias("ms")).join(listed, "user_id", "left_anti")
    reached = top_n_per_group(clicks, ["user_id", "dt", "ad_id"], [F.asc("ms")], threshold).where(F.col("rank") == threshold)
    first = reached.groupBy(F.col("user_id").alias("userid")).agg(F.min("ms").alias("ms"))
    return first.select("userid", F.timestamp_millis(F.col("ms") - F.pmod("ms", F.lit(interval_ms))).alias("batch_start"))


def ad_reach(clicks: DataFrame) -> DataFrame:
    """Per ad and day: users who clicked, those who did so for the first time, and all users so far.

    A user of an ad is held as the set of their days, built within each task.
    """
    users = clicks.groupBy(F.col("ad_id").alias("adid"), "user_id").agg(F.collect_set("dt").alias("days"))
    days = users.select("adid", F.array_min("days").alias("first"), F.explode("days").alias("dt"))
    counts = days.groupBy("adid", "dt").agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("dt") == F.col("first")).alias("new_users"))
    return counts.withColumn("reach", F.sum("new_users").over(Window.partitionBy("adid").orderBy("dt")))


def click_alerts(clicks: DataFrame, days: int = 7, factor: float = 3.0) -> DataFrame:
    """Hours in which the clicks of an area differ strongly from the mean of that hour on the ``days`` days before.

    Strongly means by more than ``factor`` times the square root of the mean plus 1.
    Each hour's count is sent on to the same hour of the following days, so an
    hour finds its mean without a look at other hours.  An hour that gets no
    count at all is as quiet as expected and needs no row.
    """
    hour = F.col("epoch_ms") - F.pmod("epoch_ms", F.lit(HOUR_MS))
    hours = clicks.groupBy("area", hour.alias("ms")).agg(F.count(F.lit(1)).alias("n"))
    span = hours.groupBy("area").agg((F.min("ms") + days * DAY_MS).alias("judged_from"))
    last = hours.agg(F.max("ms")).scalar()
    sent = hours.select("area", "n", F.explode(F.transform(F.sequence(F.lit(0), F.lit(days)), lambda d: F.struct((F.col("ms") + d * F.lit(DAY_MS)).alias("ms"), (d == 0).alias("own")))).alias("to"))
    judged = sent.groupBy("area", "to.ms").agg(
        F.sum(F.when(F.col("to.own"), F.col("n")).otherwise(0)).alias("clicks"), (F.sum(F.when(~F.col("to.own"), F.col("n")).otherwise(0)) / days).alias("expected"))
    return judged.join(span, "area").where((F.col("ms") >= F.col("judged_from")) & (F.col("ms") <= last)) \
        .where(F.abs(F.col("clicks") - F.col("expected")) > factor * F.sqrt(F.col("expected") + 1)) \
        .select("area", F.timestamp_millis("ms").alias("hour"), "clicks", "expected")


# ---- runners over a folder of tables ---------------------------------------

def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ad_click_feed")


def billable_clicks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks an advertiser can be charged for, over ``ad_click_feed`` and ``black_list``."""
    return billable_clicks(_feed(spark, folder), read_table(spark, folder, "black_list"))


def ban_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    """When each fraudulent user of ``ad_click_feed`` is banned."""
    return ban_batches(_feed(spark, folder), read_table(spark, folder, "black_list"))


def ad_reach_job(spark: SparkSession, folder: str) -> DataFrame:
    """Users that each ad of ``ad_click_feed`` has reached by each day."""
    return ad_reach(feed_clicks(_feed(spark, folder)))


def click_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unusual hours in the areas of ``ad_click_feed``."""
    return click_alerts(feed_clicks(_feed(spark, folder)))


# ---- SQL statements of the results -----------------------------------------

BILLABLE_CLICKS_SQL = f"""WITH {FEED_CLICKS_SQL},
b AS (SELECT userid FROM black_list UNION SELECT user_id FROM (SELECT user_id FROM typed GROUP BY user_id, dt, ad_id HAVING count(*) >= 30)),
c AS (SELECT dt, ad_id, value, user_id IN (SELECT userid FROM b) AS barred FROM typed)
SELECT dt, ad_id AS adid, count(*)::BIGINT AS clicks, count(*) FILTER (barred)::BIGINT AS barred,
       (count(*) FILTER (NOT barred) - count(DISTINCT value) FILTER (NOT barred))::BIGINT AS repeats,
       count(DISTINCT value) FILTER (NOT barred)::BIGINT AS billable
FROM c GROUP BY 1, 2"""

BAN_BATCHES_SQL = f"""WITH {FEED_CLICKS_SQL},
k AS (SELECT user_id, dt, ad_id, epoch_ms(record_ts) // 3000 AS k, count(*) AS n FROM typed
      WHERE user_id NOT IN (SELECT userid FROM black_list) GROUP BY 1, 2, 3, 4),
s AS (SELECT *, sum(n) OVER (PARTITION BY user_id, dt, ad_id ORDER BY k) AS total FROM k)
SELECT user_id AS userid, make_timestamp(min(k) * 3000000) AS batch_start FROM s WHERE total >= 30 GROUP BY 1"""

AD_REACH_SQL = f"""WITH {FEED_CLICKS_SQL},
d AS (SELECT DISTINCT ad_id, dt, user_id FROM typed)
SELECT ad_id AS adid, dt, count(*)::BIGINT AS users,
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM d e WHERE e.ad_id = d.ad_id AND e.user_id = d.user_id AND e.dt < d.dt))::BIGINT AS new_users,
       (SELECT count(DISTINCT user_id) FROM d e WHERE e.ad_id = d.ad_id AND e.dt <= d.dt)::BIGINT AS reach
FROM d GROUP BY 1, 2"""

CLICK_ALERTS_SQL = f"""WITH {FEED_CLICKS_SQL},
h AS (SELECT area, epoch_ms // 3600000 AS h, count(*)::BIGINT AS n FROM typed GROUP BY 1, 2),
a AS (SELECT area, unnest(range(min(h) + 168, (SELECT max(h) + 1 FROM h))) AS h FROM h GROUP BY area),
e AS (SELECT a.area, a.h, coalesce(any_value(o.n), 0) AS clicks, coalesce(sum(p.n), 0) / 7 AS expected
      FROM a LEFT JOIN h o ON o.area = a.area AND o.h = a.h
             LEFT JOIN h p ON p.area = a.area AND p.h < a.h AND p.h >= a.h - 168 AND (a.h - p.h) % 24 = 0 GROUP BY 1, 2)
SELECT area, make_timestamp(h * 3600000000) AS hour, clicks, expected FROM e WHERE abs(clicks - expected) > 3 * sqrt(expected + 1)"""
