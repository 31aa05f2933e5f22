"""Streams whose results late records may still change: click sessions, and ad traffic beside shop traffic.

Each micro-batch writes what its own records add to short, fixed stretches of
event time, once per batch number (``ChangelogTable``).  Reading a result puts
the stretches together.  No state is kept between batches and no watermark
drops anything, so results don't depend on arrival order or batching, and a
stream that is stopped and restarted neither loses nor repeats records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlytics.functions.time import existing_time
from adlytics.plans.actions import NO_CLICK, NO_LIST
from adlytics.plans.visits import visit_fields
from adlytics.streaming.changelog import ChangelogTable
from adlytics.streaming.jobs import Trigger, count_batches, stream_clicks

GAP_MS = 30 * 60_000
INTERVAL_MS = 10 * 60_000


def _start_of(ms: Column, width: int) -> Column:
    """The start of the interval of ``width`` ms that ``ms`` lies in."""
    return ms - F.pmod(ms, F.lit(width))


def session_parts_table(path: str) -> ChangelogTable:
    return ChangelogTable(path, ["user_id", "part_ms", "ad_id"],
                          "user_id STRING, part_ms BIGINT, ad_id STRING, first_ms BIGINT, last_ms BIGINT, clicks BIGINT")


def ad_click_sessions(records: DataFrame, parts: ChangelogTable, checkpoint: str, gap_ms: int = GAP_MS,
                      trigger: Trigger | None = None) -> StreamingQuery:
    """Stores each user's clicks in parts of sessions, from which ``click_sessions`` puts sessions together.

    A part holds the clicks of one stretch of ``gap_ms``.  Clicks in the same
    stretch are always less than ``gap_ms`` apart and so in the same session.
    """
    def aggregate(batch: DataFrame) -> DataFrame:
        return batch.groupBy("user_id", _start_of(F.col("epoch_ms"), gap_ms).alias("part_ms"), "ad_id").agg(
            F.min("epoch_ms").alias("first_ms"), F.max("epoch_ms").alias("last_ms"), F.count(F.lit(1)).alias("clicks"))

    return count_batches(stream_clicks(records), parts, checkpoint, aggregate, trigger)


def click_sessions(parts: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Sessions of clicks less than ``gap_ms`` apart, from the stored parts.

    A late click may have extended a part, or filled the gap between two; the
    parts are compared anew on each read.  A user has one row for each stretch of time with a click, however many clicks there are.
    """
    spans = parts.groupBy("user_id", "part_ms").agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))
    ordered = Window.partitionBy("user_id").orderBy("part_ms")
    opens = F.coalesce(F.col("first_ms") - F.lag("last_ms").over(ordered) >= gap_ms, F.lit(True))
    started = F.last(F.when(F.col("_opens"), F.col("first_ms")), ignorenulls=True).over(ordered)
    sessions = spans.withColumn("_opens", opens).select("user_id", "part_ms", started.alias("started_ms"))
    return parts.join(sessions, ["user_id", "part_ms"]).groupBy("user_id", "started_ms").agg(
        F.max("last_ms").alias("ended_ms"), F.sum("clicks").alias("clicks"), F.count_distinct("ad_id").alias("ads"),
    ).select("user_id", F.timestamp_millis("started_ms").alias("started"), F.timestamp_millis("ended_ms").alias("ended"), "clicks", "ads")


def ad_traffic_table(path: str) -> ChangelogTable:
    return ChangelogTable(path, ["start_ms"], "start_ms BIGINT, ad_clicks BIGINT")


def shop_traffic_table(path: str) -> ChangelogTable:
    return ChangelogTable(path, ["start_ms", "session_id"], "start_ms BIGINT, session_id STRING, orders BIGINT")


def ad_traffic(records: DataFrame, table: ChangelogTable, checkpoint: str, interval_ms: int = INTERVAL_MS,
               trigger: Trigger | None = None) -> StreamingQuery:
    """Stores the ad clicks of each interval of event time."""
    def aggregate(batch: DataFrame) -> DataFrame:
        return batch.groupBy(_start_of(F.col("epoch_ms"), interval_ms).alias("start_ms")).agg(F.count(F.lit(1)).alias("ad_clicks"))

    return count_batches(stream_clicks(records), table, checkpoint, aggregate, trigger)


def shop_traffic(lines: DataFrame, table: ChangelogTable, checkpoint: str, interval_ms: int = INTERVAL_MS,
                 trigger: Trigger | None = None) -> StreamingQuery:
    """Stores the sessions of each interval of event time, with the number of their orders."""
    ordered = (F.col("click") == NO_CLICK) & (F.col("orders") != NO_LIST)

    def aggregate(batch: DataFrame) -> DataFrame:
        rows = visit_fields(batch, "session_id", "time", "click", "orders").withColumn("ms", F.unix_millis(existing_time(F.col("time"))))
        return rows.where(F.col("ms").isNotNull()).groupBy(_start_of(F.col("ms"), interval_ms).alias("start_ms"), "session_id") \
            .agg(F.count_if(ordered).alias("orders"))

    return count_batches(lines, table, checkpoint, aggregate, trigger)


def traffic_side_by_side(ads: DataFrame, shop: DataFrame) -> DataFrame:
    """Per interval that either stream has a record in: ad clicks, shop sessions and orders."""
    clicks = ads.groupBy("start_ms").agg(F.sum("ad_clicks").alias("ad_clicks"))
    visits = shop.groupBy("start_ms", "session_id").agg(F.sum("orders").alias("orders")) \
        .groupBy("start_ms").agg(F.count(F.lit(1)).alias("sessions"), F.sum("orders").alias("orders"))
    none = F.lit(0).cast("bigint")
    return clicks.join(visits, "start_ms", "full_outer").select(
        F.timestamp_millis("start_ms").alias("started"), *(F.coalesce(c, none).alias(c) for c in ("ad_clicks", "sessions", "orders")))

