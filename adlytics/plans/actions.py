"""Jobs over the user action log.

Each log line holds ``_``-separated fields: 2 is the session id, 6 the clicked
category (``-1`` for none), 8 the ordered categories and 10 the paid categories
(comma lists, ``null`` for none).  Lines with fewer than 11 fields are not
actions.  The ranking jobs find the hottest product categories and, inside
them, the sessions that click them most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.functions.text import holds_fields, split_plain, split_tokens
from adlytics.operators.quality import QuarantineResult, write_with_quarantine
from adlytics.operators.ranking import top_k, top_n_per_group
from adlytics.operators.reshape import flatten_mixed, mixed_value
from adlytics.plans.sqlparts import duck_split
from adlytics.session import new_work_dir
from adlytics.tables import read_table

MIN_FIELDS = 11
NO_CLICK = "-1"
NO_LIST = "null"


def action_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Raw fields of every line: ``valid`` plus the four fields the jobs read."""
    f = split_plain(F.col(line_col), "_")
    return lines.select(
        F.col(line_col).alias("line"),
        holds_fields(f, MIN_FIELDS).alias("valid"),
        F.get(f, 2).alias("session_id"),
        F.get(f, 6).alias("f6"),
        F.get(f, 8).alias("f8"),
        F.get(f, 10).alias("f10"),
    )


def parse_user_actions(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed actions of the valid lines, sentinels turned into NULL."""
    raw = action_fields(lines, line_col)
    return raw.where("valid").select(*_typed_columns())


def _typed_columns() -> list[Column]:
    return [
        F.col("session_id"),
        F.when(F.col("f6") != NO_CLICK, F.col("f6")).alias("click_category"),
        F.when(F.col("f8") != NO_LIST, split_tokens(F.col("f8"), ",")).alias("order_categories"),
        F.when(F.col("f10") != NO_LIST, split_tokens(F.col("f10"), ",")).alias("pay_categories"),
    ]


def parse_user_actions_with_rejects(lines: DataFrame, path: str, line_col: str = "line") -> QuarantineResult:
    """Writes typed actions and rejected raw lines below ``path`` in one pass."""
    raw = action_fields(lines, line_col)
    parsed = raw.select("line", "valid", *_typed_columns())
    return write_with_quarantine(
        parsed,
        F.col("valid"),
        ["session_id", "click_category", "order_categories", "pay_categories"],
        ["line"],
        path,
    )


def action_events(lines: DataFrame, independent: bool = False, line_col: str = "line") -> DataFrame:
    """One row per (category, action) a line counts as, with its session.

    By default a line counts as a click, else as its orders, else as its
    payments.  With ``independent`` a line counts under every action it carries.
    Repeated ids in a list count again.
    """
    raw = action_fields(lines, line_col)
    is_click = F.col("f6") != NO_CLICK
    has_orders = F.col("f8") != NO_LIST
    has_pays = F.col("f10") != NO_LIST
    clicks = F.array(F.struct(F.col("f6").alias("category"), F.lit("click").alias("action")))
    orders = F.transform(split_tokens(F.col("f8"), ","),
                         lambda c: F.struct(c.alias("category"), F.lit("order").alias("action")))
    pays = F.transform(split_tokens(F.col("f10"), ","),
                       lambda c: F.struct(c.alias("category"), F.lit("pay").alias("action")))
    empty = F.array().cast("array<struct<category:string,action:string>>")
    if independent:
        items = F.concat(
            F.when(is_click, clicks).otherwise(empty),
            F.when(has_orders, orders).otherwise(empty),
            F.when(has_pays, pays).otherwise(empty),
        )
    else:
        items = F.when(is_click, clicks).when(has_orders, orders).when(has_pays, pays).otherwise(empty)
    # Tested here and not in a filter, for which Spark would split each line once more.
    items = F.when(F.col("valid"), items)
    return raw.select("session_id", F.explode(items).alias("item")).select(
        "session_id", F.col("item.category").alias("category"), F.col("item.action").alias("action")
    )


def _action_counts(events: DataFrame, keys: list[str]) -> DataFrame:
    return events.groupBy(*keys).agg(
        F.count_if(F.col("action") == "click").alias("clicks"),
        F.count_if(F.col("action") == "order").alias("orders"),
        F.count_if(F.col("action") == "pay").alias("pays"),
    )


def category_action_counts(lines: DataFrame, independent: bool = False) -> DataFrame:
    """Click, order and payment counts for every category that had an action."""
    return _action_counts(action_events(lines, independent), ["category"])


def stacked_action_counts(lines: DataFrame) -> DataFrame:
    """One row for each category and kind of action that occurs for it.

    The count is in its own column and the other two hold 0.  A line counts
    under every action it carries.
    """
    names = ["clicks", "orders", "pays"]
    rows = F.array(*[F.struct(*[(F.col(n) if n == own else F.lit(0).cast("bigint")).alias(n) for n in names]) for own in names])
    stacked = category_action_counts(lines, independent=True).select("category", F.explode(rows).alias("row")).select("category", "row.*")
    return stacked.where(F.greatest(*names) > 0)


def _category_order() -> list[Column]:
    return [F.desc("clicks"), F.desc("orders"), F.desc("pays"), F.asc("category")]


def top_categories(lines: DataFrame, n: int = 10, independent: bool = False) -> DataFrame:
    """The ``n`` categories ranked by clicks, orders, payments, then id."""
    counts = category_action_counts(lines, independent)
    ranked = top_k(counts, _category_order(), n)
    return ranked.select("rank", "category", "clicks", "orders", "pays")


def top_sessions(lines: DataFrame, n_categories: int = 10, n_sessions: int = 10,
                 work_dir: str | None = None) -> DataFrame:
    """In each top category, the sessions with the most clicks on it.

    The log is parsed once: per (category, session) action counts, far fewer
    rows than log lines, are written as Parquet to ``work_dir`` (a new folder
    below the shared checkpoint folder by default) and feed both the category
    ranking and the session ranking.  The top categories (at most
    ``n_categories`` rows) are broadcast into a semi-join, and the per-category
    cut keeps at most ``n_sessions`` rows per category inside each task before
    the final shuffle.
    """
    spark = lines.sparkSession
    path = work_dir or new_work_dir(spark, "session-counts")
    _action_counts(action_events(lines), ["category", "session_id"]).write.parquet(path)
    per_session = spark.read.parquet(path)
    per_category = per_session.groupBy("category").agg(
        F.sum("clicks").alias("clicks"), F.sum("orders").alias("orders"), F.sum("pays").alias("pays")
    )
    best = per_category.orderBy(*_category_order()).limit(n_categories).select("category")
    clicked = per_session.where(F.col("clicks") > 0).join(F.broadcast(best), "category", "left_semi")
    ranked = top_n_per_group(
        clicked.select("category", "session_id", "clicks"),
        ["category"],
        [F.desc("clicks"), F.asc("session_id")],
        n_sessions,
    )
    return ranked.select("category", "rank", "session_id", "clicks")


def line_categories(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The categories each action line touches, held as one mixed value per line
    (the clicked category as a scalar, else the order or payment list) and
    flattened one level."""
    raw = action_fields(lines, line_col).where("valid")
    listed = F.when(F.col("f8") != NO_LIST, split_tokens(F.col("f8"), ",")).when(
        F.col("f10") != NO_LIST, split_tokens(F.col("f10"), ",")
    )
    clicked = F.when(F.col("f6") != NO_CLICK, F.col("f6"))
    mixed = raw.select("session_id", mixed_value(clicked, listed).alias("categories"))
    return flatten_mixed(mixed, "categories", out="category", keep=["session_id"])


def search_text(lines: DataFrame, query: str = "café", line_col: str = "line") -> DataFrame:
    """Lines containing ``query`` literally (case-sensitive; pushed into the scan)."""
    return lines.where(F.col(line_col).contains(query)).select(F.col(line_col).alias("line"))


def sample_rows(lines: DataFrame, fraction: float = 0.4, seed: int = 12345, line_col: str = "line",
                block: int = 10_000) -> DataFrame:
    """A Bernoulli sample that depends on nothing but the rows themselves.

    The copies of a line are numbered, and one is kept when a seeded 64-bit hash
    of line and number, mapped to [0, 1), is below ``fraction``.  So neither
    partitioning nor file layout matters, and a line that holds a third of the
    input is sampled at ``fraction`` too; its numbers are dealt in blocks over all tasks.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    counts = lines.groupBy(F.col(line_col).alias("line")).agg(F.count(F.lit(1)).alias("n"))
    few = counts.where(F.col("n") <= block).select("line", F.lit(0).cast("bigint").alias("start"), "n")
    many = counts.where(F.col("n") > block).select(
        "line", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1, F.lit(block).cast("bigint"))).alias("start"), "n"
    ).repartition("line", "start")
    copies = few.unionByName(many).select(
        "line", F.explode(F.sequence(F.col("start"), F.least(F.col("n"), F.col("start") + block) - 1)).alias("copy")
    )
    mantissa = F.xxhash64(F.lit(seed), "line", "copy").bitwiseAND(F.lit((1 << 53) - 1))
    return copies.where(mantissa.cast("double") / F.lit(float(1 << 53)) < F.lit(fraction)).select("line")


def distinct_rows(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per distinct line (exact comparison)."""
    return lines.select(F.col(line_col).alias("line")).distinct()


# ---- runners over a folder of tables ---------------------------------------

def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "visit_log")


def top_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` categories ranked by clicks, orders, payments, then id, over ``visit_log``."""
    return top_categories(_log(spark, folder))


def top_categories_independent_job(spark: SparkSession, folder: str) -> DataFrame:
    """The top categories when a line counts under every action it carries, over ``visit_log``."""
    return top_categories(_log(spark, folder), independent=True)


def top_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """In each top category, the sessions with the most clicks on it, over ``visit_log``."""
    return top_sessions(_log(spark, folder))


def category_action_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Click, order and payment counts for every category that had an action, over ``visit_log``."""
    return category_action_counts(_log(spark, folder))


def parse_user_actions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parses the log into a typed table and a quarantine; returns the typed rows."""
    result = parse_user_actions_with_rejects(_log(spark, folder), new_work_dir(spark, "user-actions"))
    return result.accepted


def flatten_mixed_job(spark: SparkSession, folder: str) -> DataFrame:
    """The categories each action line touches, held as one mixed value per line, over ``visit_log``."""
    return line_categories(_log(spark, folder))


def search_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines containing ``query`` literally (case-sensitive; pushed into the scan), over ``visit_log``."""
    return search_text(_log(spark, folder))


def sample_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """A Bernoulli sample that does not depend on the partitioning, over ``visit_log``."""
    return sample_rows(_log(spark, folder))


def distinct_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct line (exact comparison), over ``visit_log``."""
    return distinct_rows(_log(spark, folder))


# ---- SQL statements of the results -----------------------------------------

_FIELDS_SQL = f"""
fields AS (SELECT {duck_split('line', '_')} AS f FROM visit_log),
acts AS (SELECT f[3] AS session_id, f[7] AS f6, f[9] AS f8, f[11] AS f10
         FROM fields WHERE len(f) >= 11)"""

_ELSE_IF_EVENTS_SQL = f"""
events AS (
  SELECT session_id, f6 AS category, 1 AS c, 0 AS o, 0 AS p FROM acts WHERE f6 <> '-1'
  UNION ALL
  SELECT session_id, unnest({duck_split('f8', ',')}), 0, 1, 0 FROM acts
   WHERE f6 = '-1' AND f8 <> 'null'
  UNION ALL
  SELECT session_id, unnest({duck_split('f10', ',')}), 0, 0, 1 FROM acts
   WHERE f6 = '-1' AND f8 = 'null' AND f10 <> 'null')"""

_INDEPENDENT_EVENTS_SQL = f"""
events AS (
  SELECT session_id, f6 AS category, 1 AS c, 0 AS o, 0 AS p FROM acts WHERE f6 <> '-1'
  UNION ALL
  SELECT session_id, unnest({duck_split('f8', ',')}), 0, 1, 0 FROM acts WHERE f8 <> 'null'
  UNION ALL
  SELECT session_id, unnest({duck_split('f10', ',')}), 0, 0, 1 FROM acts WHERE f10 <> 'null')"""

_COUNTS_SQL = """
counts AS (SELECT category, sum(c)::BIGINT AS clicks, sum(o)::BIGINT AS orders,
                  sum(p)::BIGINT AS pays FROM events GROUP BY category)"""

_RANK_SQL = """
SELECT rank, category, clicks, orders, pays FROM (
  SELECT (row_number() OVER (ORDER BY clicks DESC, orders DESC, pays DESC, category))::INTEGER AS rank, *
  FROM counts) WHERE rank <= 10"""

TOP_CATEGORIES_SQL = f"WITH {_FIELDS_SQL}, {_ELSE_IF_EVENTS_SQL}, {_COUNTS_SQL} {_RANK_SQL}"

TOP_CATEGORIES_INDEPENDENT_SQL = f"WITH {_FIELDS_SQL}, {_INDEPENDENT_EVENTS_SQL}, {_COUNTS_SQL} {_RANK_SQL}"

CATEGORY_ACTION_COUNTS_SQL = (
    f"WITH {_FIELDS_SQL}, {_ELSE_IF_EVENTS_SQL}, {_COUNTS_SQL} "
    "SELECT category, clicks, orders, pays FROM counts"
)

TOP_SESSIONS_SQL = f"""WITH {_FIELDS_SQL}, {_ELSE_IF_EVENTS_SQL}, {_COUNTS_SQL},
best AS (SELECT category FROM counts
         ORDER BY clicks DESC, orders DESC, pays DESC, category LIMIT 10),
per_session AS (SELECT f6 AS category, session_id, count(*)::BIGINT AS clicks FROM acts
                WHERE f6 <> '-1' AND f6 IN (SELECT category FROM best) GROUP BY 1, 2)
SELECT category, rank, session_id, clicks FROM (
  SELECT *, (row_number() OVER (PARTITION BY category ORDER BY clicks DESC, session_id))::INTEGER AS rank
  FROM per_session) WHERE rank <= 10"""

PARSE_USER_ACTIONS_SQL = f"""WITH {_FIELDS_SQL}
SELECT session_id,
       CASE WHEN f6 <> '-1' THEN f6 END AS click_category,
       CASE WHEN f8 <> 'null' THEN {duck_split('f8', ',')} END AS order_categories,
       CASE WHEN f10 <> 'null' THEN {duck_split('f10', ',')} END AS pay_categories
FROM acts"""

FLATTEN_MIXED_SQL = f"WITH {_FIELDS_SQL}, {_ELSE_IF_EVENTS_SQL} SELECT session_id, category FROM events"

SEARCH_TEXT_SQL = "SELECT line FROM visit_log WHERE contains(line, 'café')"

DISTINCT_ROWS_SQL = "SELECT DISTINCT line FROM visit_log"


def stacked_action_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Click, order and payment counts of every category, one kind a row."""
    return stacked_action_counts(read_table(spark, folder, "visit_log"))
