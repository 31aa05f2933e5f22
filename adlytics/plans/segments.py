"""Segments of visitors who behave alike, for targeted campaigns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlytics.plans.actions import NO_CLICK, NO_LIST
from adlytics.plans.visits import visit_fields
from adlytics.session import new_work_dir
from adlytics.tables import read_table

ACTIONS = ["searches", "clicks", "orders", "pays"]
POINTS_PER_TASK = 100_000  # k-means passes over the points hundreds of times, and each task reports back each time


def visitor_segments(lines: DataFrame, k: int = 5, starts: int = 5) -> DataFrame:
    """Per user: numbers of searches, clicks, orders and payments, and one of ``k`` segments.

    Users lie where the logarithms of their counts put them, and k-means looks for
    the segments.  Users with equal counts are one weighted point.  Of ``starts``
    runs from different starting points, the one with the least total distance
    is kept.  A line counts under every kind of action it carries.
    """
    spark = lines.sparkSession
    rows = visit_fields(lines, "user_id", "keyword", "click", "orders", "pays")
    carried = [F.col("keyword") != NO_LIST, F.col("click") != NO_CLICK, F.col("orders") != NO_LIST, F.col("pays") != NO_LIST]
    path = new_work_dir(spark, "visitors")
    rows.select("user_id", *(c.alias(name) for c, name in zip(carried, ACTIONS))) \
        .groupBy("user_id").agg(*(F.count_if(name).alias(name) for name in ACTIONS)).write.parquet(path)
    users = spark.read.parquet(path)
    points = users.groupBy(*ACTIONS).agg(F.count(F.lit(1)).cast("double").alias("weight")) \
        .withColumn("features", array_to_vector(F.array(*(F.log1p(F.col(name)) for name in ACTIONS)))).persist()
    try:
        different = points.count()
        if different <= k:  # each of the few points is a segment
            number = F.row_number().over(Window.orderBy(*ACTIONS)) - 1
            return users.join(points.limit(k).select(*ACTIONS, number.alias("segment")), ACTIONS).select("user_id", *ACTIONS, "segment")
        packed = points.coalesce(different // POINTS_PER_TASK + 1)
        models = [KMeans(k=k, seed=seed, weightCol="weight", maxIter=200, tol=0.0).fit(packed) for seed in range(starts)]
        best = min(models, key=lambda model: model.summary.trainingCost)
        segments = new_work_dir(spark, "segments")
        best.transform(points).select(*ACTIONS, F.col("prediction").alias("segment")).write.parquet(segments)
    finally:
        points.unpersist()
    return users.join(spark.read.parquet(segments), ACTIONS).select("user_id", *ACTIONS, "segment")


def visitor_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Five segments of the visitors in ``visit_log``."""
    return visitor_segments(read_table(spark, folder, "visit_log"))
