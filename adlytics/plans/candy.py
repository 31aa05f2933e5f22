"""Grouped reports over candy colour counts (``State``, ``Color``, ``Count``).

States and colours compare as exact strings and NULL forms its own group;
repeated rows count again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adlytics.functions.text import tuple_text
from adlytics.operators.keyed import sorted_value_lists
from adlytics.operators.ranking import top_n_per_group
from adlytics.session import checkpoint_root, new_work_dir
from adlytics.sources.files import read_csv
from adlytics.tables import read_table

COLUMNS = ["State", "Color", "Count"]
log = logging.getLogger(__name__)


def read_candy_csv(spark: SparkSession, path: str) -> DataFrame:
    """Candy counts from CSV with a header line and inferred types (``State``,
    ``Color``, ``Count``), ready for the reports."""
    return read_csv(spark, path).select(
        F.col("State").cast("string"), F.col("Color").cast("string"), F.col("Count").cast("int")
    )


def top_colors_by_state(candy: DataFrame, n: int = 3) -> DataFrame:
    """Per state, the ``n`` colours with the largest summed count."""
    totals = (
        candy.where(F.col("State").isNotNull() & F.col("Count").isNotNull())
        .groupBy("State", "Color")
        .agg(F.sum("Count").alias("total"))
    )
    ranked = top_n_per_group(totals, ["State"], [F.desc("total"), F.asc_nulls_last("Color")], n)
    return ranked.select("State", "rank", "Color", "total")


def color_count_report(candy: DataFrame, state: str | None = None) -> DataFrame:
    """Per (state, colour), the number of rows carrying a count, largest first."""
    rows = candy if state is None else candy.where(F.col("State") == F.lit(state))
    report = rows.groupBy("State", "Color").agg(F.count("Count").alias("Total"))
    return report.orderBy(F.desc("Total"))


def report_with_group_count(report: DataFrame) -> tuple[DataFrame, int]:
    """The report and its number of groups, counted during one materialization."""
    checkpoint_root(report.sparkSession)
    obs = Observation("groups")
    observed = report.observe(obs, F.count(F.lit(1)).alias("groups"))
    rows = observed.checkpoint(eager=True)
    groups = int(obs.get["groups"])
    log.info("colour count report: %s groups", groups)
    return rows, groups


def sum_by_key(candy: DataFrame) -> DataFrame:
    """Total count per colour; 0 for a colour whose counts are all missing."""
    return candy.groupBy("Color").agg(F.coalesce(F.sum("Count"), F.lit(0)).alias("total"))


def sum_count_by_key(candy: DataFrame) -> DataFrame:
    """Sum (NULL when none) and number of counts per state, without dividing."""
    return candy.groupBy("State").agg(F.sum("Count").alias("total"), F.count("Count").alias("n"))


def int_mean_by_key(candy: DataFrame) -> DataFrame:
    """Mean count per state, truncated toward zero; NULL when a state has no count."""
    agg = candy.groupBy("State").agg(F.sum("Count").alias("_s"), F.count("Count").alias("_n"))
    mean = F.when(F.col("_n") > 0, F.expr("_s div _n"))
    return agg.select("State", mean.alias("mean"))


def group_values(candy: DataFrame) -> DataFrame:
    """Every non-NULL count of each (state, colour), sorted ascending."""
    return sorted_value_lists(candy, ["State", "Color"], "Count", "counts")


def project_expr(candy: DataFrame) -> DataFrame:
    """Every row with its count doubled."""
    return candy.select("State", "Color", (F.col("Count") * 2).alias("Count"))


def filter_rows(candy: DataFrame, state: str = "CA") -> DataFrame:
    """Rows of one state (exact match; the filter reaches the Parquet scan)."""
    return candy.where(F.col("State") == F.lit(state)).select(*COLUMNS)


def observe_total(candy: DataFrame) -> tuple[DataFrame, Observation]:
    """Rows passed through unchanged, with the total count gathered on the way.

    ``observation.get`` holds ``total`` after the first action on the returned
    frame; metrics come from successful task attempts only.
    """
    obs = Observation("candy_total")
    out = candy.select(*COLUMNS).observe(obs, F.coalesce(F.sum("Count"), F.lit(0)).alias("total"))
    return out, obs


def write_with_total(candy: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Writes the rows to ``path`` and reports their total count, gathered during that write."""
    out, seen = observe_total(candy)
    out.write.parquet(path)
    total = int(seen.get["total"])
    log.info("wrote candy rows with a total count of %s to %s", total, path)
    return candy.sparkSession.read.schema(out.schema).parquet(path), total


def tuple_lines(candy: DataFrame) -> DataFrame:
    """Rows rendered as ``(State,Color,Count)`` text lines."""
    return candy.select(tuple_text("State", "Color", "Count").alias("value"))


# ---- runners over a folder of tables ---------------------------------------

def _candy(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "candy_counts")


def top_colors_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, the ``n`` colours with the largest summed count, over ``candy_counts``."""
    return top_colors_by_state(_candy(spark, folder))


def color_count_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows carrying a count per (state, colour), largest first; logs the group count."""
    return report_with_group_count(color_count_report(_candy(spark, folder)))[0]


def color_count_report_state_job(spark: SparkSession, folder: str) -> DataFrame:
    """The colour count report for the state CA; logs the group count."""
    return report_with_group_count(color_count_report(_candy(spark, folder), state="CA"))[0]


def sum_by_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total count per colour; 0 for a colour whose counts are all missing, over ``candy_counts``."""
    return sum_by_key(_candy(spark, folder))


def sum_count_by_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sum (NULL when none) and number of counts per state, without dividing, over ``candy_counts``."""
    return sum_count_by_key(_candy(spark, folder))


def int_mean_by_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean count per state, truncated toward zero; NULL when a state has no count, over ``candy_counts``."""
    return int_mean_by_key(_candy(spark, folder))


def group_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-NULL count of each (state, colour), sorted ascending, over ``candy_counts``."""
    return group_values(_candy(spark, folder))


def project_expr_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with its count doubled, over ``candy_counts``."""
    return project_expr(_candy(spark, folder))


def filter_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of one state (exact match; the filter reaches the Parquet scan), over ``candy_counts``."""
    return filter_rows(_candy(spark, folder))


def observe_sum_job(spark: SparkSession, folder: str) -> DataFrame:
    """Candy rows written unchanged; their total count is gathered on the way and logged."""
    return write_with_total(_candy(spark, folder), new_work_dir(spark, "candy-rows"))[0]


# ---- SQL statements of the results -----------------------------------------

TOP_COLORS_BY_STATE_SQL = """
WITH totals AS (SELECT State, Color, sum(Count)::BIGINT AS total FROM candy_counts
                WHERE State IS NOT NULL AND Count IS NOT NULL GROUP BY 1, 2)
SELECT State, rank, Color, total FROM (
  SELECT *, (row_number() OVER (PARTITION BY State ORDER BY total DESC, Color ASC NULLS LAST))::INTEGER AS rank
  FROM totals) WHERE rank <= 3"""

COLOR_COUNT_REPORT_SQL = """
SELECT State, Color, count(Count)::BIGINT AS Total FROM candy_counts GROUP BY 1, 2"""

COLOR_COUNT_REPORT_STATE_SQL = """
SELECT State, Color, count(Count)::BIGINT AS Total FROM candy_counts WHERE State = 'CA' GROUP BY 1, 2"""

SUM_BY_KEY_SQL = "SELECT Color, coalesce(sum(Count), 0)::BIGINT AS total FROM candy_counts GROUP BY 1"

SUM_COUNT_BY_KEY_SQL = """
SELECT State, sum(Count)::BIGINT AS total, count(Count)::BIGINT AS n FROM candy_counts GROUP BY 1"""

INT_MEAN_BY_KEY_SQL = """
SELECT State, CASE WHEN count(Count) > 0 THEN trunc(sum(Count) / count(Count))::BIGINT END AS mean
FROM candy_counts GROUP BY 1"""

GROUP_VALUES_SQL = """
SELECT State, Color, coalesce(list_sort(list(Count) FILTER (WHERE Count IS NOT NULL)), []::INTEGER[]) AS counts
FROM candy_counts GROUP BY 1, 2"""

PROJECT_EXPR_SQL = "SELECT State, Color, (Count * 2)::INTEGER AS Count FROM candy_counts"

FILTER_ROWS_SQL = "SELECT State, Color, Count FROM candy_counts WHERE State = 'CA'"

OBSERVE_SUM_SQL = "SELECT State, Color, Count FROM candy_counts"
