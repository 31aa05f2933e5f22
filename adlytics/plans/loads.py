"""Loading jobs: declared-schema CSV and JSON inputs into typed Parquet tables,
text and partitioned sinks, and SQL over files by path."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adlytics.operators.layout import write_by_rule
from adlytics.operators.quality import QuarantineResult, write_with_quarantine
from adlytics.plans.candy import tuple_lines
from adlytics.session import new_work_dir
from adlytics.sources.files import query_files, read_csv, read_json, write_parquet, write_text_lines
from adlytics.tables import read_table

# Declared layout of the fire-call dispatch CSV: 28 columns in file order.
FIRE_CALLS_SCHEMA = (
    "CallNumber INT, UnitID STRING, IncidentNumber INT, CallType STRING, CallDate STRING, "
    "WatchDate STRING, CallFinalDisposition STRING, AvailableDtTm STRING, Address STRING, "
    "City STRING, Zipcode INT, Battalion STRING, StationArea STRING, Box STRING, "
    "OriginalPriority STRING, Priority STRING, FinalPriority INT, ALSUnit BOOLEAN, "
    "CallTypeGroup STRING, NumAlarms INT, UnitType STRING, UnitSequenceInCallDispatch INT, "
    "FirePreventionDistrict STRING, SupervisorDistrict STRING, Neighborhood STRING, "
    "Location STRING, RowID STRING, Delay FLOAT"
)

# Declared layout of blog author records; every column is declared NOT NULL.
BLOG_SCHEMA = (
    "Id BIGINT, First STRING, Last STRING, Url STRING, Published STRING, Hits INT, "
    "Campaigns ARRAY<STRING>"
)
BLOG_COLUMNS = ["Id", "First", "Last", "Url", "Published", "Hits", "Campaigns"]

PEOPLE_COLUMNS = ["id", "username", "age"]
log = logging.getLogger(__name__)


@dataclass
class LoadResult:
    table: DataFrame
    rows: int
    path: str


def csv_to_parquet(spark: SparkSession, csv_path: str, schema: str, target: str) -> LoadResult:
    """Reads a CSV with header and declared schema, writes it as Parquet (failing
    if ``target`` exists) and counts the rows during that write."""
    obs = Observation("rows")
    rows = read_csv(spark, csv_path, schema).observe(obs, F.count(F.lit(1)).alias("rows"))
    write_parquet(rows, target)
    count = int(obs.get["rows"])
    log.info("loaded %s rows from %s into %s", count, csv_path, target)
    return LoadResult(spark.read.parquet(target), count, target)


def fire_calls_to_parquet(spark: SparkSession, csv_path: str, target: str) -> LoadResult:
    """The fire-call CSV as a typed Parquet table, with its row count."""
    return csv_to_parquet(spark, csv_path, FIRE_CALLS_SCHEMA, target)


def json_append_and_query(spark: SparkSession, json_path: str, target: str,
                          columns: list[str] | None = None, missing: dict[str, str] | None = None) -> DataFrame:
    """Appends JSON Lines (inferred types) to a Parquet folder, then queries the
    folder by path in SQL.

    JSON leaves out NULLs, so nothing can be inferred for a column without a value, or
    from an empty file.  Such columns of ``missing`` are added with the types given there.
    """
    rows = read_json(spark, json_path)
    absent = {c: F.lit(None).cast(kind) for c, kind in (missing or {}).items() if c not in rows.columns}
    write_parquet(rows.withColumns(absent) if absent else rows, target, append=True)
    return query_files(spark, "parquet", target, ", ".join(f"`{c}`" for c in columns) if columns else "*")


def people_json_to_parquet(spark: SparkSession, json_path: str, target: str) -> DataFrame:
    """Appends people to a Parquet folder and returns all that it holds."""
    return json_append_and_query(spark, json_path, target, PEOPLE_COLUMNS, dict(zip(PEOPLE_COLUMNS, ["bigint", "string", "bigint"])))


def load_declared_json(spark: SparkSession, json_path: str, schema: str, columns: list[str],
                       path: str) -> QuarantineResult:
    """Reads JSON Lines with a declared schema and enforces NOT NULL on ``columns``:
    rows with a NULL there go to the quarantine, unchanged."""
    rows = read_json(spark, json_path, schema)
    valid = F.lit(True)
    for c in columns:
        valid = valid & F.col(c).isNotNull()
    return write_with_quarantine(rows.withColumn("_valid", valid), F.col("_valid"), rows.columns,
                                 rows.columns, path)


def blog_load_declared(spark: SparkSession, json_path: str, path: str) -> QuarantineResult:
    return load_declared_json(spark, json_path, BLOG_SCHEMA, BLOG_COLUMNS, path)


def sink_text_lines(candy: DataFrame, path: str) -> DataFrame:
    """Writes ``(State,Color,Count)`` lines as a text folder and reads them back."""
    write_text_lines(tuple_lines(candy), path)
    # A value may hold a carriage return, which doesn't end the line.
    return candy.sparkSession.read.text(path, lineSep="\n")


def partition_by_rule(candy: DataFrame, path: str, rule: Mapping[str, int] | None = None,
                      default: int = 2) -> DataFrame:
    """Writes candy rows into one folder per assigned partition and reads them back."""
    write_by_rule(candy, "State", rule or {"CA": 0, "TX": 1}, default, path)
    return candy.sparkSession.read.parquet(path).select("State", "Color", "Count", "partition")


# ---- runners over a folder of tables ---------------------------------------

def sink_text_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Writes ``(State,Color,Count)`` lines as a text folder and reads them back, over ``candy_counts``."""
    return sink_text_lines(read_table(spark, folder, "candy_counts"), new_work_dir(spark, "candy-text"))


def partition_by_rule_job(spark: SparkSession, folder: str) -> DataFrame:
    """Writes candy rows into one folder per assigned partition and reads them back, over ``candy_counts``."""
    return partition_by_rule(read_table(spark, folder, "candy_counts"), new_work_dir(spark, "candy-parts"))


# ---- SQL statements of the results -----------------------------------------

PARTITION_BY_RULE_SQL = """
SELECT State, Color, Count,
       (CASE WHEN State = 'CA' THEN 0 WHEN State = 'TX' THEN 1 ELSE 2 END)::INTEGER AS partition
FROM candy_counts"""

SINK_TEXT_LINES_SQL = """
SELECT '(' || coalesce(State, 'null') || ',' || coalesce(Color, 'null') || ','
       || coalesce(Count::VARCHAR, 'null') || ')' AS value FROM candy_counts"""
