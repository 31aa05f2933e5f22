"""File sources and sinks.

Thin, declarative wrappers over ``spark.read`` / ``DataFrame.write`` that fix
the options the jobs rely on: declared schemas where the layout is known,
failing (not overwriting) when an output folder exists, and one text line per
row for text sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a file, folder or glob, as ``value``."""
    return spark.read.text(path)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: its ``path`` and whole ``content``."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """CSV with a header line; declared ``schema`` when given, else inferred types.

    A value that doesn't fit its declared type is an error, not a NULL.
    """
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("mode", "FAILFAST").csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON Lines; declared ``schema`` when given, else inferred types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def query_files(spark: SparkSession, fmt: str, path: str, columns: str = "*") -> DataFrame:
    """SQL over files addressed by path, without registering a table."""
    if "`" in path:
        raise ValueError("path must not contain a backquote")
    return spark.sql(f"SELECT {columns} FROM {fmt}.`{path}`")


def write_parquet(df: DataFrame, path: str, append: bool = False) -> None:
    """Writes Parquet; fails if the target exists unless ``append``."""
    df.write.mode("append" if append else "errorifexists").parquet(path)


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Writes a one-column string frame as text, one file per partition; fails if it exists."""
    if len(lines.columns) != 1:
        raise ValueError("a text sink takes exactly one string column")
    lines.write.mode("errorifexists").text(path)
