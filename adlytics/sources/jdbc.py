"""JDBC tables as sources and sinks.

Reads run in parallel when a numeric partition column with bounds is given:
Spark issues one range query per partition, and rows outside the bounds still
land in the first or last partition.  Writes append in one call per batch and
let errors propagate.  Connection settings and credentials are arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A whole table, optionally split into ``num_partitions`` range reads on ``column``."""
    props = dict(properties or {})
    if column is not None:
        if lower is None or upper is None or not num_partitions:
            raise ValueError("a partition column needs lower, upper and num_partitions")
        return spark.read.jdbc(
            url, table, column=column, lowerBound=lower, upperBound=upper,
            numPartitions=num_partitions, properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    column_types: str | None = None,
) -> None:
    """Appends every row once; each task writes its partition in batches."""
    writer = df.write.mode("append").option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(properties or {}))


def users_to_jdbc(people: DataFrame, url: str, properties: dict[str, str] | None = None,
                  table: str = "users") -> DataFrame:
    """Appends people as (name, age) rows and returns the table content afterwards."""
    rows = people.select(people["username"].alias("name"), people["age"].cast("bigint").alias("age"))
    append_jdbc(rows, url, table, properties)
    return read_jdbc(people.sparkSession, url, table, properties)
