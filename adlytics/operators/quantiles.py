"""Exact quantiles per group, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantile(df: DataFrame, key: str, value: str, percent: int, out: str) -> DataFrame:
    """Per ``key``: the smallest ``value`` that at least ``percent`` % of the key's values don't exceed.

    Equal values are counted first.  The counts are added up by whole number,
    which finds the one whole number the quantile rounds to, and only the values
    around that are then looked at one by one.  NULL is a key of its own; rows
    with a NULL value are left out, and so are keys without another one.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie in (0, 100]")
    counts = df.where(F.col(value).isNotNull()).select(F.col(key).alias("_k"), F.col(value).cast("double").alias("_v")) \
        .groupBy("_k", F.rint("_v").alias("_whole"), "_v").agg(F.count(F.lit(1)).alias("_n"))
    whole = counts.groupBy("_k", "_whole").agg(F.sum("_n").alias("_n"))
    so_far = F.sum("_n").over(Window.partitionBy("_k").orderBy("_whole"))
    total = F.sum("_n").over(Window.partitionBy("_k"))
    hit = whole.select("_k", "_whole", "_n", so_far.alias("_so_far"), F.ceil(total * percent / 100).alias("_rank")) \
        .where((F.col("_so_far") >= F.col("_rank")) & (F.col("_so_far") - F.col("_n") < F.col("_rank"))) \
        .select(F.col("_k").alias("_hk"), F.col("_whole").alias("_hw"), (F.col("_rank") - F.col("_so_far") + F.col("_n")).alias("_left"))
    near = counts.join(hit, F.col("_k").eqNullSafe(F.col("_hk")) & (F.col("_whole") == F.col("_hw")))
    reached = F.sum("_n").over(Window.partitionBy("_k", "_whole").orderBy("_v")) >= F.col("_left")
    return near.withColumn("_reached", reached).where("_reached").groupBy(F.col("_k").alias(key)).agg(F.min("_v").alias(out))
