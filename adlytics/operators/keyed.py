"""Keyed combinations that take more than one built-in call."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlytics.session import checkpoint_root


def sorted_value_lists(
    df: DataFrame, keys: list[str], value: str, out: str
) -> DataFrame:
    """Per key, all non-NULL values of ``value`` sorted ascending, repeats kept.

    Values are first counted per (key, value) with map-side combining, so a key
    holding a third of all rows ships one row per distinct value instead of one
    per input row; the list is expanded from (value, multiplicity) pairs last.
    A key whose values are all NULL gets an empty list.
    """
    pairs = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    grouped = pairs.groupBy(*keys).agg(
        F.sort_array(
            F.collect_list(F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), F.col("_n").alias("n"))))
        ).alias("_pairs")
    )
    expanded = F.flatten(
        F.transform(F.col("_pairs"), lambda s: F.array_repeat(s["v"], s["n"].cast("int")))
    )
    element_type = df.schema[value].dataType.simpleString()
    return grouped.select(
        *keys,
        F.coalesce(expanded, F.array().cast(f"array<{element_type}>")).alias(out),
    )


def cogroup_lists(
    left: DataFrame,
    left_key: str,
    left_value: str,
    right: DataFrame,
    right_key: str,
    right_value: str,
    key_name: str,
    left_out: str,
    right_out: str,
) -> DataFrame:
    """For every non-NULL key on either side, both sides' sorted value lists.

    A side without the key, or with only NULL values for it, gives an empty list.
    """
    lhs = sorted_value_lists(
        left.where(F.col(left_key).isNotNull()).select(F.col(left_key).alias(key_name), left_value),
        [key_name], left_value, left_out,
    )
    rhs = sorted_value_lists(
        right.where(F.col(right_key).isNotNull()).select(F.col(right_key).alias(key_name), right_value),
        [key_name], right_value, right_out,
    )
    ltype = left.schema[left_value].dataType.simpleString()
    rtype = right.schema[right_value].dataType.simpleString()
    joined = lhs.join(rhs, key_name, "full_outer")
    return joined.select(
        key_name,
        F.coalesce(F.col(left_out), F.array().cast(f"array<{ltype}>")).alias(left_out),
        F.coalesce(F.col(right_out), F.array().cast(f"array<{rtype}>")).alias(right_out),
    )


def last_match_lookup(
    lookup: DataFrame, key: str, value: str, position: str
) -> DataFrame:
    """One row per key: the ``value`` of the row with the largest ``position``.

    This is "scan the list in order, the last match wins" as an aggregate, so
    the lookup never multiplies rows of the side it is joined to.
    """
    return lookup.groupBy(key).agg(F.max_by(F.col(value), F.col(position)).alias(value))


def lookup_or_zero(probe: DataFrame, probe_key: str, lookup: DataFrame, key: str, value: str,
                   out: str) -> DataFrame:
    """Left-joins a reduced lookup table; a miss or NULL value gives 0."""
    side = lookup.select(F.col(key).alias("_lk"), F.col(value).alias("_lv"))
    joined = probe.join(side, F.col(probe_key) == F.col("_lk"), "left")
    return joined.select(*probe.columns, F.coalesce(F.col("_lv"), F.lit(0)).cast("bigint").alias(out))


def sum_of_partition_max(df: DataFrame, key: str, value: str, bucket: Column | None = None) -> DataFrame:
    """Per key: the maximum within each bucket, floored at 0, summed over buckets.

    ``bucket`` defaults to the input partition; pass an explicit column for a
    result that does not depend on the data layout.
    """
    b = bucket if bucket is not None else F.spark_partition_id()
    per_bucket = df.groupBy(F.col(key), b.alias("_bucket")).agg(
        F.greatest(F.max(value), F.lit(0)).alias("_m")
    )
    return per_bucket.groupBy(key).agg(F.sum("_m").alias("total"))


def number_rows(df: DataFrame, order: list[str | Column], position: str = "position") -> DataFrame:
    """Numbers rows 0..n-1 by ``order`` (which must be unique) without one-task windows.

    Rows are range-partitioned and sorted by ``order``; each row's number is its
    index inside its range plus the row count of all earlier ranges.  The ranged
    rows are checkpointed first, so the counts and the indexes come from one
    materialization even if a stage is recomputed.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
        .checkpoint(eager=True)
    )
    # One row per range: the offsets table is bounded by the partition count.
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return ranged.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).alias(position)
    )


def zip_by_position(left: DataFrame, left_order: list[str | Column], right: DataFrame,
                    right_order: list[str | Column]) -> DataFrame:
    """Pairs the i-th row of ``left`` with the i-th row of ``right``.

    Both sides are numbered by their unique order columns and joined on the
    number.  Sides of unequal length raise an error.
    """
    lhs = number_rows(left, left_order, "_pos")
    rhs = number_rows(right, right_order, "_pos")
    n_left, n_right = lhs.count(), rhs.count()
    if n_left != n_right:
        raise ValueError(f"cannot zip datasets of {n_left} and {n_right} rows")
    lhs = lhs.select("_pos", *[F.col(c).alias(f"left_{c}") for c in left.columns])
    rhs = rhs.select("_pos", *[F.col(c).alias(f"right_{c}") for c in right.columns])
    return lhs.join(rhs, "_pos").withColumnRenamed("_pos", "position")
