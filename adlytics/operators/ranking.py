"""Ranking operators.

``top_n_per_group`` filters on ``row_number`` over a partitioned window.  Spark
plans a filter ``row_number() <= n`` as a ``WindowGroupLimit`` that keeps only n
rows per group inside each map task before the shuffle, so a group holding a
third of all rows still sends at most n rows per task across the network.
``top_k`` is ``orderBy(..).limit(k)``, planned as ``TakeOrderedAndProject``:
every task keeps its k best rows and one task merges them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """At most ``n`` rows per group, ranked 1..n by ``order`` (a total order)."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order), numbered 1..k.

    The numbering window runs after the limit, over at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
