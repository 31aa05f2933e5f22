"""Partition-aware operators.

Results that depend on the data layout take a ``bucket`` column defaulting to
``spark_partition_id()``; pass an explicit bucket for layout-free results.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_partition(df: DataFrame, out: str = "pid") -> DataFrame:
    """Adds the number of the partition holding each row."""
    return df.withColumn(out, F.spark_partition_id())


def select_partition(df: DataFrame, index: int) -> DataFrame:
    """Rows of one partition of the current layout."""
    return df.where(F.spark_partition_id() == F.lit(index))


def bucket_max(df: DataFrame, value: str, bucket: Column | None = None) -> DataFrame:
    """Maximum of ``value`` per bucket; empty buckets have no row."""
    b = bucket if bucket is not None else F.spark_partition_id()
    return df.groupBy(b.alias("bucket")).agg(F.max(value).alias("max"))


def bucket_profile(df: DataFrame, bucket: Column | None = None) -> DataFrame:
    """Row count per bucket."""
    b = bucket if bucket is not None else F.spark_partition_id()
    return df.groupBy(b.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


def assign_by_rule(key: Column, rule: Mapping[str, int], default: int) -> Column:
    """Partition number of each row: ``rule[key]`` for listed keys, else ``default``."""
    expr = None
    for k, part in rule.items():
        cond = key == F.lit(k)
        expr = F.when(cond, F.lit(part)) if expr is None else expr.when(cond, F.lit(part))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def route_by_rule(df: DataFrame, key: str, rule: Mapping[str, int], default: int,
                  out: str = "partition") -> DataFrame:
    """Moves rows to in-memory partitions chosen by ``rule`` (``repartitionById``).

    A listed key lands wholly in its partition, so a hot key makes a large
    partition; for storage prefer ``write_by_rule``, which spreads every
    partition's rows over many tasks.
    """
    n = max([*rule.values(), default]) + 1
    tagged = df.withColumn(out, assign_by_rule(F.col(key), rule, default).cast("int"))
    return tagged.repartitionById(n, F.col(out))


def write_by_rule(df: DataFrame, key: str, rule: Mapping[str, int], default: int, path: str,
                  out: str = "partition") -> None:
    """Writes each assigned partition to its own ``<out>=<n>`` folder; fails if ``path`` exists."""
    tagged = df.withColumn(out, assign_by_rule(F.col(key), rule, default).cast("int"))
    tagged.write.partitionBy(out).mode("errorifexists").parquet(path)
