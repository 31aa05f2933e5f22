"""Streaming sources for topic records.

A topic record has ``topic``, ``kafka_partition``, ``record_offset``,
``record_ts`` (arrival time) and ``value``.  ``read_kafka`` subscribes to a
broker; ``read_record_files`` streams folders of Parquet files holding the same
columns (a table stand-in for a topic).  Every job takes the resulting stream,
so the source can be swapped without touching the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.sources.fs import exists, list_files, stream_path

RECORD_SCHEMA = (
    "topic STRING, kafka_partition INT, record_offset BIGINT, record_ts TIMESTAMP, value STRING"
)


def read_record_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      topic: str | None = None) -> DataFrame:
    """Topic records stored as Parquet files, as a stream; optionally one topic only."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_path(spark, path))
    return stream.where(F.col("topic") == F.lit(topic)) if topic is not None else stream


def read_line_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Log lines stored as Parquet files with a ``line`` column, as a stream."""
    reader = spark.readStream.schema("line STRING")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """Records of ``topic`` from a Kafka cluster, with values decoded as UTF-8 text.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("record_ts"),
        F.col("value").cast("string").alias("value"),
    )


def subscribe(spark: SparkSession, topic: str = "ad-clicks", bootstrap_servers: str | None = None,
              path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The records of one topic: from Kafka when servers are given, else from record files."""
    if bootstrap_servers:
        return read_kafka(spark, bootstrap_servers, topic)
    if path is None:
        raise ValueError("give bootstrap_servers or a path of record files")
    return read_record_files(spark, path, max_files_per_trigger, topic=topic)


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP endpoint (``value``), for trials; it keeps no offsets."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def publish_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publishes ``key``/``value`` rows to a topic in one batch write."""
    (
        records.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def publish_record_files(records: DataFrame, path: str, topic: str = "ad-clicks",
                         partitions: int | None = None) -> None:
    """Appends ``value`` rows to a folder of topic-record files, the layout
    ``read_record_files`` streams.

    Each Spark partition becomes a topic partition numbered by its index (pass
    ``partitions`` to spread the rows over that many), and ``record_ts`` is the
    time of publishing.  Offsets run 0, 1, 2, ... within a partition and go on
    after those the topic already holds; publish to one folder from one job at a time.
    """
    rows = records.repartition(partitions) if partitions else records
    pid = F.spark_partition_id()
    offset = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    out = rows.select(
        F.lit(topic).alias("topic"),
        pid.alias("kafka_partition"),
        offset.alias("record_offset"),
        F.current_timestamp().alias("record_ts"),
        F.col("value").cast("string").alias("value"),
    )
    spark = records.sparkSession
    if exists(spark, path) and list_files(spark, path, ".parquet"):
        # One row a topic partition.
        used = spark.read.schema(RECORD_SCHEMA).parquet(path).where(F.col("topic") == F.lit(topic)) \
            .groupBy("kafka_partition").agg((F.max("record_offset") + 1).alias("_next"))
        out = out.join(F.broadcast(used), "kafka_partition", "left").withColumn(
            "record_offset", F.col("record_offset") + F.coalesce("_next", F.lit(0))
        ).select(*out.columns)
    out.write.mode("append").parquet(path)


def publish_stream_kafka(records: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
                         trigger: dict | None = None):
    """Publishes a stream of ``key``/``value`` rows to a Kafka topic (needs the
    Spark Kafka connector)."""
    writer = (
        records.select("key", "value").writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()
