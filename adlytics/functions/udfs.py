"""Functions registered for use from SQL.

``name_prefix`` is a SQL-bodied function, so it is inlined into the plan and
runs in whole-stage code generation.  ``mean_of`` is a grouped
aggregate written in pandas: it takes values and how often each one occurs, so
equal values can be counted by Spark first, which keeps the Python side small.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from adlytics.session import ship_package

NAME_PREFIX_FUNCTION = "add_name_prefix"
MEAN = "mean_of"


def register_name_prefix(spark: SparkSession, name: str = NAME_PREFIX_FUNCTION) -> None:
    """``name(x)`` returns ``'Name: ' || x``, NULL for NULL."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(value STRING) RETURNS STRING "
        "RETURN concat('Name: ', value)"
    )


def _mean(values: pd.Series, times: pd.Series) -> float | None:
    known = values.notna()
    n = times[known].sum()
    return float((values[known] * times[known]).sum()) / float(n) if n > 0 else None


def register_mean(spark: SparkSession, name: str = MEAN) -> None:
    """``name(value, times)`` is the mean of the values that aren't NULL, each counted
    ``times`` times; ``name(salary, 1)`` works on plain rows.  NULL when there is none."""
    ship_package(spark)
    spark.udf.register(name, F.pandas_udf(_mean, DoubleType()))
