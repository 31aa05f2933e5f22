"""Reports on emergency calls; each row of ``fire_calls`` is one unit sent to a call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.operators.quantiles import exact_quantile
from adlytics.tables import read_table


def response_report(units: DataFrame, percent: int = 90) -> DataFrame:
    """Per neighbourhood: how long its calls wait for the first unit.

    A call's delay is the smallest of its units there; one without a delay
    counts in ``calls`` only.  ``p90_delay`` (named after ``percent``) is exact
    and one of the delays.  Calls without a neighbourhood are a group of their own.
    """
    delay = F.col("Delay").cast("double")
    calls = units.groupBy("Neighborhood", "CallNumber").agg(F.min(F.when(~F.isnan(delay), delay)).alias("delay"))
    report = calls.groupBy("Neighborhood").agg(F.count(F.lit(1)).alias("calls"), F.count("delay").alias("timed_calls"), F.avg("delay").alias("mean_delay"))
    name = f"p{percent}_delay"
    slow = exact_quantile(calls, "Neighborhood", "delay", percent, name).withColumnRenamed("Neighborhood", "_n")
    return report.join(slow, F.col("Neighborhood").eqNullSafe(F.col("_n")), "left").drop("_n")


def response_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Waiting times for the first unit in each neighbourhood of ``fire_calls``."""
    return response_report(read_table(spark, folder, "fire_calls"))


RESPONSE_REPORT_SQL = """WITH
c AS (SELECT Neighborhood, CallNumber, min(Delay::DOUBLE) FILTER (NOT isnan(Delay)) AS delay FROM fire_calls GROUP BY 1, 2)
SELECT Neighborhood, count(*)::BIGINT AS calls, count(delay)::BIGINT AS timed_calls, avg(delay) AS mean_delay,
       list_sort(list(delay) FILTER (delay IS NOT NULL))[(count(delay) * 9 + 9) // 10] AS p90_delay
FROM c GROUP BY Neighborhood"""
