"""Structured Streaming jobs over ad-click topic records and replayed files.

Every job takes a streaming DataFrame (from ``streaming.sources``), a checkpoint
folder and output locations, and returns the started ``StreamingQuery``.  The
default trigger processes everything available and stops (a backfill); pass
``{"processingTime": "3 seconds"}`` for a live run.  Restarting with the same
checkpoint resumes after the last committed batch.

Counting jobs keep no state: each micro-batch aggregates its own rows and
writes per-key deltas.  Jobs whose decisions need running totals (the
blacklist, the running value count) keep them in Spark's state store.  Outputs
go through ``foreachBatch`` into ``ChangelogTable``s, written once per batch id
so retried batches never count twice, or through the exactly-once Parquet file
sink.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlytics.functions.text import split_tokens
from adlytics.functions.time import floor_to_multiple, utc_datetime_string
from adlytics.plans.ads import MILLIS, tag_clicks
from adlytics.sources.fs import newest_file, replace_file
from adlytics.streaming.changelog import BATCH, ChangelogTable

AVAILABLE_NOW = {"availableNow": True}
Trigger = dict


def _start(stream: DataFrame, checkpoint: str, trigger: Trigger | None, *, output_mode: str = "update",
           each_batch: Callable[[DataFrame, int], None] | None = None, path: str | None = None,
           partition_by: list[str] | None = None) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or AVAILABLE_NOW))
    if each_batch is not None:
        return writer.foreachBatch(each_batch).start()
    writer = writer.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(path)


def finish(query: StreamingQuery) -> None:
    """Waits for a backfill query to stop and raises its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def stream_clicks(records: DataFrame) -> DataFrame:
    """Valid clicks of a record stream with ``epoch_ms``, ``ts``, ``dt`` and position."""
    keep = ["kafka_partition", "record_offset", "record_ts"]
    return tag_clicks(records, "value", MILLIS, keep).where("valid").drop("valid")


# ---- ingest --------------------------------------------------------------------

INGEST_COLUMNS = ["kafka_partition", "record_offset", "record_ts", "ts", "dt", "area", "city",
                  "user_id", "ad_id"]


def ingest_clicks(records: DataFrame, path: str, checkpoint: str,
                  trigger: Trigger | None = None) -> StreamingQuery:
    """Typed clicks and quarantined records, written by the exactly-once file sink.

    One folder per ``accepted`` value; rejected rows keep their raw ``value``.
    """
    tagged = tag_clicks(records, "value", MILLIS, ["kafka_partition", "record_offset", "record_ts", "value"])
    out = tagged.select(
        "kafka_partition", "record_offset", "record_ts", "ts",
        F.date_from_unix_date(F.floor(F.col("epoch_ms") / F.lit(86_400_000)).cast("int")).alias("dt"),
        "area", "city", "user_id", "ad_id",
        F.when(~F.col("valid"), F.col("value")).alias("value"),
        F.col("valid").alias("accepted"),
    )
    return _start(out, checkpoint, trigger, output_mode="append", path=path, partition_by=["accepted"])


def ingested(spark: SparkSession, path: str, accepted: bool = True) -> DataFrame:
    """Rows the ingest sink committed: the click table, or the quarantine."""
    rows = spark.read.parquet(path).where(F.col("accepted") == F.lit(accepted))
    if accepted:
        return rows.select(*INGEST_COLUMNS)
    return rows.select("kafka_partition", "record_offset", "record_ts", "value")


def capture_records(records: DataFrame, path: str, checkpoint: str,
                    trigger: Trigger | None = None) -> StreamingQuery:
    """Stores subscribed records unchanged with the exactly-once file sink."""
    cols = ["topic", "kafka_partition", "record_offset", "record_ts", "value"]
    return _start(records.select(*cols), checkpoint, trigger, output_mode="append", path=path)


# ---- filtering against a black list reloaded per batch ------------------------------

def exclude_listed_clicks(records: DataFrame, load_black_list: Callable[[SparkSession], DataFrame],
                          out: ChangelogTable, checkpoint: str,
                          trigger: Trigger | None = None) -> StreamingQuery:
    """Parsed clicks without users on the black list, which is re-read every batch."""
    clicks = stream_clicks(records).select(
        "kafka_partition", "record_offset", "ts", "area", "city", "user_id", "ad_id"
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        listed = load_black_list(batch.sparkSession).select(F.col("userid"))
        kept = batch.join(listed, batch["user_id"] == listed["userid"], "left_anti")
        out.write_batch(kept, batch_id)

    return _start(clicks, checkpoint, trigger, output_mode="append", each_batch=each)


# ---- running and windowed counts --------------------------------------------------

def _changelog_sink(table: ChangelogTable) -> Callable[[DataFrame, int], None]:
    def each(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)
    return each


def running_value_count(records: DataFrame, out: ChangelogTable, checkpoint: str,
                        trigger: Trigger | None = None) -> StreamingQuery:
    """Cumulative count per whole record value (NULL is one key); keys never expire."""
    counts = records.groupBy("value").agg(F.count(F.lit(1)).alias("count"))
    return _start(counts, checkpoint, trigger, each_batch=_changelog_sink(out))


def windowed_counts(rows: DataFrame, time_col: str, key_col: str, width: str, slide: str | None = None,
                    key_out: str | None = None, count_out: str = "clicks", start_out: str = "window_start",
                    end_out: str | None = "window_end") -> DataFrame:
    """Rows per (window, key) over tumbling or sliding windows aligned to the epoch."""
    window = F.window(time_col, width, slide) if slide else F.window(time_col, width)
    counts = rows.groupBy(window.alias("w"), F.col(key_col).alias(key_out or key_col)).agg(
        F.count(F.lit(1)).alias(count_out)
    )
    cols = [F.col("w.start").alias(start_out)]
    if end_out:
        cols.append(F.col("w.end").alias(end_out))
    return counts.select(*cols, key_out or key_col, count_out)


def count_batches(rows: DataFrame, table: ChangelogTable, checkpoint: str, aggregate: Callable[[DataFrame], DataFrame],
                  trigger: Trigger | None = None) -> StreamingQuery:
    """Writes ``aggregate`` of every micro-batch to ``table``, once per batch."""
    return _start(rows, checkpoint, trigger, output_mode="append", each_batch=_delta_sink(table, aggregate))


def _delta_sink(table: ChangelogTable, aggregate: Callable[[DataFrame], DataFrame]):
    def each(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(aggregate(batch), batch_id)
    return each


def tumbling_ad_count(records: DataFrame, out: ChangelogTable, checkpoint: str, width: str = "6 seconds",
                      trigger: Trigger | None = None) -> StreamingQuery:
    """Clicks per ad in consecutive windows of arrival time.

    Each micro-batch counts its own clicks per (window, ad) and stores them
    as deltas; ``out.totals`` sums them.  No state is kept between batches, so
    a late record simply adds to its window.
    """
    def aggregate(batch: DataFrame) -> DataFrame:
        return windowed_counts(batch, "record_ts", "ad_id", width)

    return _start(stream_clicks(records), checkpoint, trigger, output_mode="append",
                  each_batch=_delta_sink(out, aggregate))


def sliding_ad_count(records: DataFrame, panes: ChangelogTable, checkpoint: str, slide_ms: int = 10_000,
                     trigger: Trigger | None = None) -> StreamingQuery:
    """Clicks per ad per event-time pane of ``slide_ms``, stored as per-batch deltas.

    Sliding windows are sums of consecutive panes (``sliding_windows`` over
    ``panes.totals``), so a click is counted once, not once per window, and
    no state is kept between batches: late clicks add to their panes.
    """
    def aggregate(batch: DataFrame) -> DataFrame:
        return windowed_counts(batch, "ts", "ad_id", f"{slide_ms} milliseconds")

    return _start(stream_clicks(records), checkpoint, trigger, output_mode="append",
                  each_batch=_delta_sink(panes, aggregate))


def sliding_windows(panes: DataFrame, width_ms: int = 60_000, slide_ms: int = 10_000) -> DataFrame:
    """Per (window, ad): windows ``[s, s + width_ms)`` for every ``s`` that is a
    multiple of ``slide_ms``, summed from the pane counts they cover."""
    if width_ms % slide_ms:
        raise ValueError("the window width must be a multiple of the slide")
    offsets = F.array(*[F.lit(i * slide_ms) for i in range(width_ms // slide_ms)])
    start = F.unix_millis(F.col("window_start")) - F.col("_offset")
    per_window = panes.select(F.explode(offsets).alias("_offset"), "window_start", "ad_id", "clicks").select(
        F.timestamp_millis(start).alias("window_start"), "ad_id", "clicks"
    )
    summed = per_window.groupBy("window_start", "ad_id").agg(F.sum("clicks").alias("clicks"))
    return summed.select(
        "window_start",
        F.timestamp_millis(F.unix_millis("window_start") + F.lit(width_ms)).alias("window_end"),
        "ad_id",
        "clicks",
    )


def batch_word_count(records: DataFrame, out: ChangelogTable, checkpoint: str, width: str = "3 seconds",
                     trigger: Trigger | None = None) -> StreamingQuery:
    """Word counts within each arrival-time interval of ``width``; nothing carries
    over between intervals.  Stored as per-batch deltas (``out.totals``)."""
    def aggregate(batch: DataFrame) -> DataFrame:
        words = batch.where(F.col("value").isNotNull()).select(
            "record_ts", F.explode(split_tokens(F.col("value"), " ")).alias("word")
        )
        return windowed_counts(words, "record_ts", "word", width,
                               count_out="count", start_out="batch_start", end_out=None)

    return _start(records, checkpoint, trigger, output_mode="append", each_batch=_delta_sink(out, aggregate))


# ---- daily totals merged into a stored table ----------------------------------------

DAILY_KEYS = ["dt", "area", "city", "adid"]
DAILY_SCHEMA = "dt STRING, area STRING, city STRING, adid STRING, count BIGINT"


def daily_counts_table(path: str) -> ChangelogTable:
    return ChangelogTable(path, DAILY_KEYS, DAILY_SCHEMA)


def ad_daily_counts(records: DataFrame, stored: DataFrame, table: ChangelogTable, checkpoint: str,
                    trigger: Trigger | None = None) -> StreamingQuery:
    """Clicks per (dt, area, city, ad) merged into the stored daily totals.

    The stored table seeds the changelog once; each micro-batch adds its own
    click counts per key as deltas, written once per batch id, so a retried or
    replayed batch never counts twice.  ``table.totals`` is the merged table:
    stored count plus every batch's clicks.  No state is kept between batches,
    so late clicks still add to their own day and nothing grows but the log.
    """
    table.seed(stored.select(*DAILY_KEYS, F.col("count").cast("bigint")))

    def aggregate(batch: DataFrame) -> DataFrame:
        return batch.groupBy("dt", "area", "city", F.col("ad_id").alias("adid")).agg(
            F.count(F.lit(1)).alias("count")
        )

    return _start(stream_clicks(records), checkpoint, trigger, output_mode="append",
                  each_batch=_delta_sink(table, aggregate))


# ---- recent-click trend ---------------------------------------------------------------

TREND_SCHEMA = "array<struct<time:string,clicks:bigint>>"


def ad_click_trend(records: DataFrame, recent: ChangelogTable, snapshot: str, checkpoint: str,
                   horizon_ms: int = 60_000, step_ms: int = 10_000,
                   trigger: Trigger | None = None) -> StreamingQuery:
    """Clicks per ``step_ms`` bucket of event time, kept in a JSON file below
    ``snapshot`` that every batch replaces (``read_trend``): the buckets of the
    last ``horizon_ms`` before the end of the newest bucket, in time order.
    Each run has a file of its own and leaves those of other runs alone.

    ``recent`` keeps, per batch, the bucket totals inside the horizon.  The
    next horizon's totals are the previous ones plus the batch's own bucket
    counts: the horizon only moves forward, so any bucket in it is either in
    the previous horizon or new in this batch.  A batch therefore reads at most
    ``horizon_ms / step_ms`` stored rows and no state is kept; late clicks
    count in their buckets while those are in the horizon.
    """
    target = f"{snapshot}/trend-{uuid.uuid4().hex}.json"

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        added = batch.groupBy(floor_to_multiple(F.col("epoch_ms"), step_ms).alias("bucket_ms")).agg(
            F.count(F.lit(1)).alias("_added")
        )
        previous = recent.read_batch(spark, batch_id - 1).withColumnRenamed("clicks", "_before")
        # One row per bucket touched: small, and used twice below.
        merged = previous.join(added, "bucket_ms", "full_outer").select(
            "bucket_ms",
            (F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_added"), F.lit(0))).alias("clicks"),
        ).persist()
        try:
            newest = merged.agg(F.max("bucket_ms")).first()[0]
            horizon = merged.where(F.lit(False)) if newest is None else merged.where(
                F.col("bucket_ms") >= F.lit(newest + step_ms - horizon_ms)
            )
            recent.write_batch(horizon, batch_id)
        finally:
            merged.unpersist()
        render_trend(recent.read_batch(spark, batch_id), target)

    return _start(stream_clicks(records), checkpoint, trigger, output_mode="append", each_batch=each)


def render_trend(recent: DataFrame, target: str) -> None:
    """Replaces the file ``target`` with a JSON array of the (few) recent bucket counts."""
    items = F.struct(utc_datetime_string(F.col("bucket_ms")).alias("time"), F.col("clicks"))
    rendered = recent.agg(F.to_json(F.sort_array(F.collect_list(items)))).first()[0]
    replace_file(recent.sparkSession, target, rendered)


def latest_trend_file(spark: SparkSession, snapshot: str) -> str | None:
    """The trend file of the run that wrote last, if any."""
    return newest_file(spark, f"{snapshot}/trend-*.json")


def read_trend(spark: SparkSession, snapshot: str) -> DataFrame:
    """The rows of the current trend snapshot (empty before the first batch)."""
    latest = latest_trend_file(spark, snapshot)
    if latest is None:
        return spark.createDataFrame([], "time STRING, clicks BIGINT")
    parsed = spark.read.text(latest).select(F.explode(F.from_json("value", TREND_SCHEMA)).alias("r"))
    return parsed.select("r.time", "r.clicks")


# ---- click-fraud blacklist -------------------------------------------------------------

USER_AD_KEYS = ["dt", "userid", "adid"]
USER_AD_SCHEMA = "dt STRING, userid STRING, adid STRING, count BIGINT"
BLACK_LIST_SCHEMA = "userid STRING, origin STRING"


@dataclass
class BlacklistTables:
    black_list: ChangelogTable
    user_ad_count: ChangelogTable

    @classmethod
    def at(cls, root: str) -> "BlacklistTables":
        return cls(
            ChangelogTable(f"{root}/black_list", ["userid"], BLACK_LIST_SCHEMA),
            ChangelogTable(f"{root}/user_ad_count", USER_AD_KEYS, USER_AD_SCHEMA),
        )

    def final_black_list(self, spark: SparkSession) -> DataFrame:
        """Every listed user once, with the origin of its first listing."""
        return self.black_list.first_seen(spark)


def ad_blacklist(records: DataFrame, stored: DataFrame, tables: BlacklistTables, checkpoint: str,
                 threshold: int = 30, load_stored: Callable[[SparkSession], DataFrame] | None = None,
                 trigger: Trigger | None = None) -> StreamingQuery:
    """Bans, for good, a user who reaches ``threshold`` clicks on one ad in one day.

    The state store keeps running (day, user, ad) totals with a built-in
    streaming aggregation, combined map-side, so a user with a third of all
    clicks costs one row per task.  Each batch re-reads the black list as it
    stood before the batch (the stored users, seeded once, the bans of earlier
    batches, and ``load_stored`` when given) and drops its users' updated
    totals.  The remaining totals are upserted into ``user_ad_count`` and any
    user with a total at the threshold is inserted into ``black_list`` once.
    So a banned user's totals stop at the batch of the ban (whose clicks all
    count), stored users are never counted, and the banned set is the same
    however the stream is batched.
    """
    tables.black_list.seed(stored.select("userid", F.lit("stored").alias("origin")).distinct())
    clicks = stream_clicks(records)
    totals = clicks.groupBy("dt", F.col("user_id").alias("userid"), F.col("ad_id").alias("adid")).agg(
        F.count(F.lit(1)).alias("count")
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        listed = tables.black_list.log(spark).where(F.col(BATCH) < F.lit(batch_id)).select("userid")
        added = spark.createDataFrame([], BLACK_LIST_SCHEMA)
        if load_stored is not None:
            now_stored = load_stored(spark).select("userid").distinct()
            added = now_stored.join(listed, "userid", "left_anti").select("userid", F.lit("stored").alias("origin"))
            listed = listed.unionByName(now_stored)
        rows = batch.join(listed.distinct(), "userid", "left_anti").persist()
        try:
            tables.user_ad_count.write_batch(rows, batch_id)
            bans = rows.where(F.col("count") >= threshold).select(
                "userid", F.lit("stream").alias("origin")
            ).distinct().unionByName(added)
            # Most batches list nobody; writing only non-empty sets keeps the
            # black list, which every batch re-reads, to a few folders.
            if bans.limit(1).count() > 0:
                tables.black_list.write_batch(bans, batch_id)
        finally:
            rows.unpersist()

    return _start(totals, checkpoint, trigger, each_batch=each)


# ---- joins and per-batch transforms ------------------------------------------------------

def deliveries_table(path: str) -> ChangelogTable:
    return ChangelogTable(path, ["kafka_partition", "record_offset"],
                          "window_start TIMESTAMP, value STRING, kafka_partition INT, record_offset BIGINT")


def log_deliveries(records: DataFrame, table: ChangelogTable, checkpoint: str, width: str = "3 seconds",
                   trigger: Trigger | None = None) -> StreamingQuery:
    """Stores every delivery of a value with the arrival window it belongs to, however late it comes."""
    rows = records.where(F.col("value").isNotNull()).select(
        F.window("record_ts", width)["start"].alias("window_start"), "value", "kafka_partition", "record_offset"
    )
    return _start(rows, checkpoint, trigger, output_mode="append", each_batch=_changelog_sink(table))


def join_deliveries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Deliveries of ``right`` joined to the first delivery of the same value in the same window of ``left``.

    The first one has the smallest partition and offset, so the rows don't
    depend on how the streams were cut into batches.  A value that is delivered
    k times gives at most k rows, never all pairs; no delivery joins itself.
    """
    position = F.struct("kafka_partition", "record_offset")
    firsts = left.groupBy("window_start", "value").agg(F.min(position).alias("first"))
    return right.join(firsts, ["window_start", "value"]).where(F.col("first") != position).select(
        "window_start", "value",
        F.col("first.kafka_partition").alias("first_partition"), F.col("first.record_offset").alias("first_offset"),
        F.col("kafka_partition").alias("second_partition"), F.col("record_offset").alias("second_offset"),
    )


def transform_batches(stream: DataFrame, transform: Callable[[DataFrame], DataFrame], out: ChangelogTable,
                      checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Applies a batch transform to every micro-batch and stores its rows with the batch id."""
    def each(batch: DataFrame, batch_id: int) -> None:
        out.write_batch(batch.transform(transform).withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)

    return _start(stream, checkpoint, trigger, output_mode="append", each_batch=each)
