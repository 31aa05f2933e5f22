"""Rows that depend on earlier rows of the same key, for keys of any size.

A window partitioned by the key alone would gather a key's rows in one task.
Here the rows of a key are cut into stretches that follow each other in the
order, for example one for each hour.  Windows run within a stretch, and what a
stretch needs from earlier ones is carried over in one row for each stretch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_value_before(df: DataFrame, keys: list[str], stretch: str, order: list[str], value: str, out: str, once: bool = False) -> DataFrame:
    """Adds ``out``: the last non-NULL ``value`` of the same key on a row before this one in ``order``.

    ``stretch`` is a column that never falls when ``order`` rises; all rows that
    share it and the keys are sorted in one task.  Keys and ``stretch`` must not
    be NULL.  Rows that are equal in ``order`` come one after the other in no
    particular order; with ``once``, only one of them is kept.
    """
    parts = [*keys, stretch]
    before = Window.partitionBy(*parts).orderBy(*order)
    within = df.repartition(*parts).withColumn(out, F.last(value, ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, -1)))
    if once:
        within = within.withColumn("_same", F.lag(F.struct(*order)).over(before).eqNullSafe(F.struct(*order))).where(~F.col("_same")).drop("_same")
    # One row for each stretch; the last one before it may be several stretches back.
    # Rows without a value only show that their stretch exists, so they are dealt without their place.
    place = F.when(F.col(value).isNotNull(), F.struct(*order)).alias("_place")
    ends = df.select(*parts, place, value).repartition(*parts).groupBy(*parts).agg(F.max_by(value, "_place").alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("_carried", F.last("_end", ignorenulls=True).over(earlier)).drop("_end")
    return within.join(carried, parts).withColumn(out, F.coalesce(out, "_carried")).select(*df.columns, out)
