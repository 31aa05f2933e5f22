"""Jobs over people records (``id``, ``username``, ``age``) and salaries
(``name``, ``salary``): typed conforming, joins on names, lookups, SQL views,
SQL-callable functions and mean/total aggregates."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.functions.udfs import (
    MEAN,
    NAME_PREFIX_FUNCTION,
    register_mean,
    register_name_prefix,
)
from adlytics.operators.keyed import cogroup_lists, last_match_lookup, lookup_or_zero
from adlytics.operators.ranking import top_k
from adlytics.session import new_work_dir
from adlytics.tables import read_table

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def conform_people(people: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed user records (id, name, age INT) and the rows whose age does not fit."""
    fits = F.col("age").isNull() | F.col("age").between(INT_MIN, INT_MAX)
    users = people.where(fits).select(
        "id", F.col("username").alias("name"), F.col("age").cast("int").alias("age")
    )
    return users, people.where(~fits)


def write_conformed(people: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """``conform_people`` written to ``path/users`` and ``path/rejects``, and read from there."""
    found = []
    for name, rows in zip(("users", "rejects"), conform_people(people)):
        rows.write.parquet(f"{path}/{name}")
        found.append(people.sparkSession.read.schema(rows.schema).parquet(f"{path}/{name}"))
    return found[0], found[1]


def people_sql_view(people: DataFrame, view: str = "user") -> DataFrame:
    """Registers the people as a temporary view and selects name and age in SQL."""
    people.createOrReplaceTempView(view)
    return people.sparkSession.sql(f"SELECT username, age FROM `{view}`")


def take_first(people: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` people with the smallest ids, ranked 1..n."""
    return top_k(people, [F.asc("id")], n).select("rank", "id", "username", "age")


def _pairs(people: DataFrame, salaries: DataFrame, how: str) -> DataFrame:
    joined = people.join(salaries, people["username"] == salaries["name"], how)
    return joined.select(people["username"].alias("name"), "id", "age", "salary")


def join_inner(people: DataFrame, salaries: DataFrame) -> DataFrame:
    """People paired with salaries of the same name; repeated names multiply."""
    return _pairs(people, salaries, "inner")


def join_left(people: DataFrame, salaries: DataFrame) -> DataFrame:
    """As ``join_inner``, keeping people without a salary (salary NULL)."""
    return _pairs(people, salaries, "left")


def cogroup(people: DataFrame, salaries: DataFrame) -> DataFrame:
    """Per name on either side: sorted ages and sorted salaries, empty when missing."""
    return cogroup_lists(people, "username", "age", salaries, "name", "salary", "name", "ages", "salaries")


def broadcast_lookup(people: DataFrame, salaries: DataFrame) -> DataFrame:
    """Each salary row with the age of the last (largest id) person of that name, else 0.

    The lookup is reduced to one row per name before the join, so salary rows
    never multiply; adaptive execution broadcasts that table when it is small.
    """
    lookup = last_match_lookup(people, "username", "age", "id")
    out = lookup_or_zero(salaries, "name", lookup, "username", "age", "age")
    return out.select("name", "salary", "age")


def _private_view(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def udf_prefix(people: DataFrame, view: str | None = None) -> DataFrame:
    """Labels every person with the SQL function that prefixes ``Name: ``."""
    spark = people.sparkSession
    register_name_prefix(spark)
    view = view or _private_view("people")
    people.createOrReplaceTempView(view)
    return spark.sql(f"SELECT id, {NAME_PREFIX_FUNCTION}(username) AS label FROM `{view}`")


def salary_mean(salaries: DataFrame) -> DataFrame:
    """Mean of the non-NULL salaries as a double; NULL when there is none."""
    return salaries.agg(F.avg("salary").alias("mean"))


def salary_totals(salaries: DataFrame) -> DataFrame:
    """Total (0 when none), row count, value count and the truncated mean."""
    agg = salaries.agg(
        F.sum("salary").alias("_s"), F.count(F.lit(1)).alias("rows"), F.count("salary").alias("n")
    )
    return agg.select(
        F.coalesce(F.col("_s"), F.lit(0)).cast("bigint").alias("total"),
        "rows",
        "n",
        F.when(F.col("n") > 0, F.expr("_s div n")).alias("int_mean"),
    )


def salary_mean_by_name(salaries: DataFrame, view: str | None = None) -> DataFrame:
    """Mean salary per name through an aggregate registered for SQL.

    Equal salaries of a name are counted first, with map-side combining, so a
    name that holds a third of all rows sends each salary to Python only once.
    The salaries of a name are dealt to 64 parts, and the means of the parts,
    weighted by their counts, give the mean of the name.
    """
    spark = salaries.sparkSession
    register_mean(spark)
    view = view or _private_view("salaries")
    salaries.createOrReplaceTempView(view)
    return spark.sql(
        f"""
        WITH counted AS (SELECT name, salary, count(*) AS times FROM `{view}` GROUP BY name, salary),
        sizes AS (SELECT name, pmod(hash(salary), 64) AS part, sum(times) AS times FROM counted WHERE salary IS NOT NULL GROUP BY ALL),
        means AS (SELECT name, pmod(hash(salary), 64) AS part, {MEAN}(salary, times) AS mean FROM counted GROUP BY name, pmod(hash(salary), 64))
        SELECT means.name, {MEAN}(mean, coalesce(times, 0)) AS mean FROM means LEFT JOIN sizes ON means.name <=> sizes.name AND means.part = sizes.part GROUP BY means.name
        """
    )


# ---- runners over a folder of tables ---------------------------------------

def _people(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "people")


def _salaries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "salaries")


def conform_people_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed user records (id, name, age INT) of the ``people`` table; rows that don't fit are written beside them."""
    return write_conformed(_people(spark, folder), new_work_dir(spark, "people"))[0]


def people_sql_view_job(spark: SparkSession, folder: str) -> DataFrame:
    """Registers the people as a temporary view and selects name and age in SQL, over ``people``."""
    return people_sql_view(_people(spark, folder))


def take_first_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` people with the smallest ids, ranked 1..n, over ``people``."""
    return take_first(_people(spark, folder))


def join_inner_job(spark: SparkSession, folder: str) -> DataFrame:
    """People paired with salaries of the same name, over ``people`` and ``salaries``."""
    return join_inner(_people(spark, folder), _salaries(spark, folder))


def join_left_job(spark: SparkSession, folder: str) -> DataFrame:
    """People with their salaries, keeping those without one, over ``people`` and ``salaries``."""
    return join_left(_people(spark, folder), _salaries(spark, folder))


def cogroup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per name on either side: sorted ages and salaries, over ``people`` and ``salaries``."""
    return cogroup(_people(spark, folder), _salaries(spark, folder))


def broadcast_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each salary row with the age of the last person of that name, else 0, over ``people`` and ``salaries``."""
    return broadcast_lookup(_people(spark, folder), _salaries(spark, folder))


def udf_prefix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Labels every person with the SQL function that prefixes ``Name: ``, over ``people``."""
    return udf_prefix(_people(spark, folder))


def salary_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the non-NULL salaries as a double; NULL when there is none, over ``salaries``."""
    return salary_mean(_salaries(spark, folder))


def salary_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total (0 when none), row count, value count and the truncated mean, over ``salaries``."""
    return salary_totals(_salaries(spark, folder))


def salary_mean_by_name_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary per name through an aggregate registered for SQL, over ``salaries``."""
    return salary_mean_by_name(_salaries(spark, folder))


# ---- SQL statements of the results -----------------------------------------

CONFORM_PEOPLE_SQL = """
SELECT id, username AS name, age::INTEGER AS age FROM people
WHERE age IS NULL OR age BETWEEN -2147483648 AND 2147483647"""

PEOPLE_SQL_VIEW_SQL = "SELECT username, age FROM people"

TAKE_FIRST_SQL = """
SELECT (row_number() OVER (ORDER BY id))::INTEGER AS rank, id, username, age
FROM people ORDER BY id LIMIT 10"""

JOIN_INNER_SQL = """
SELECT p.username AS name, p.id, p.age, s.salary FROM people p JOIN salaries s ON p.username = s.name"""

JOIN_LEFT_SQL = """
SELECT p.username AS name, p.id, p.age, s.salary FROM people p LEFT JOIN salaries s ON p.username = s.name"""

COGROUP_SQL = """
WITH a AS (SELECT username AS name, coalesce(list_sort(list(age) FILTER (WHERE age IS NOT NULL)), []::BIGINT[]) AS ages
           FROM people WHERE username IS NOT NULL GROUP BY 1),
     s AS (SELECT name, coalesce(list_sort(list(salary) FILTER (WHERE salary IS NOT NULL)), []::INTEGER[]) AS salaries
           FROM salaries WHERE name IS NOT NULL GROUP BY 1)
SELECT coalesce(a.name, s.name) AS name, coalesce(a.ages, []::BIGINT[]) AS ages,
       coalesce(s.salaries, []::INTEGER[]) AS salaries
FROM a FULL OUTER JOIN s ON a.name = s.name"""

BROADCAST_LOOKUP_SQL = """
WITH last AS (SELECT username, age FROM (
  SELECT username, age, row_number() OVER (PARTITION BY username ORDER BY id DESC) AS rn FROM people)
  WHERE rn = 1)
SELECT s.name, s.salary, coalesce(l.age, 0)::BIGINT AS age
FROM salaries s LEFT JOIN last l ON s.name = l.username"""

UDF_PREFIX_SQL = "SELECT id, 'Name: ' || username AS label FROM people"

SALARY_MEAN_SQL = "SELECT avg(salary)::DOUBLE AS mean FROM salaries"

SALARY_TOTALS_SQL = """
SELECT coalesce(sum(salary), 0)::BIGINT AS total, count(*)::BIGINT AS rows, count(salary)::BIGINT AS n,
       CASE WHEN count(salary) > 0 THEN trunc(sum(salary) / count(salary))::BIGINT END AS int_mean
FROM salaries"""

SALARY_MEAN_BY_NAME_SQL = "SELECT name, avg(salary)::DOUBLE AS mean FROM salaries GROUP BY name"
