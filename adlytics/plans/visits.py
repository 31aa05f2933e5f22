"""How visitors move through the shop, from the user action log.

A log line holds ``_``-separated fields: 0 day, 1 user, 2 session, 3 page, 4
time, 5 searched keyword, 6 clicked category, 8 and 9 ordered categories and
products, 10 and 11 paid categories and products.  ``-1`` stands for no click and ``null`` for an
absent value.  Lines with fewer than 11 fields are ignored.  Times are text of
fixed width, so their text order is their time order.

A crawler's session can hold a large share of all lines.  Jobs that need lines
in order cut sessions by the hour; all others combine rows within each task
before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlytics.functions.text import holds_fields, split_plain, split_tokens
from adlytics.functions.time import existing_date, existing_time
from adlytics.operators.ordered import last_value_before
from adlytics.plans.actions import MIN_FIELDS, NO_CLICK, NO_LIST
from adlytics.plans.sqlparts import duck_split
from adlytics.tables import read_table

FIELDS = {"day": 0, "user_id": 1, "session_id": 2, "page": 3, "time": 4, "keyword": 5, "click": 6,
          "orders": 8, "order_products": 9, "pays": 10, "pay_products": 11}
HOUR = len("yyyy-MM-dd HH")


def visit_fields(lines: DataFrame, *names: str, min_fields: int = MIN_FIELDS, line_col: str = "line") -> DataFrame:
    """The named fields (see ``FIELDS``) and the ``line`` of every line with enough fields."""
    parts = split_plain(F.col(line_col), "_")
    fields = F.struct(F.col(line_col).alias("line"), *[F.get(parts, FIELDS[name]).alias(name) for name in names])
    # A generator instead of a filter, for which Spark would split each line once more.
    return lines.select(F.explode(F.when(holds_fields(parts, min_fields), F.array(fields))).alias("f")).select("f.*")


def products(listed: Column) -> Column:
    """The distinct non-empty items of a comma list, in code-point order; none for ``null``."""
    items = F.array_sort(F.array_distinct(F.array_remove(F.split(listed, ","), "")))
    return F.when(listed != NO_LIST, items).otherwise(F.array().cast("array<string>"))


def _kind(clicked: Column, ordered: Column, paid: Column) -> Column:
    """What a line counts as: a click, else an order, else a payment."""
    return F.when(clicked != NO_CLICK, "click").when(ordered != NO_LIST, "order").when(paid != NO_LIST, "pay")


def session_summary(lines: DataFrame) -> DataFrame:
    """Per session: its user, time span, numbers of actions by kind, and first and last page.

    The first and the last line (by time, then by the whole line) are kept as
    minimum and maximum, which combine within each task; user and pages are cut
    out of them at the end.  Lines without an existing time are ignored.

    Spark sorts the lines of a task to combine them, so they are first dealt to
    tasks of even size, however large the files are.
    """
    rows = visit_fields(lines, "session_id", "time", "click", "orders", "pays").where(existing_time(F.col("time")).isNotNull())
    kind, place = _kind(F.col("click"), F.col("orders"), F.col("pays")), F.struct("time", "line")
    dealt = rows.select("session_id", "time", "line", kind.alias("kind")).hint("rebalance", "session_id")
    found = dealt.select("session_id", place.alias("place"), "kind").groupBy("session_id").agg(
        F.min("place").alias("first"), F.max("place").alias("last"), F.count(F.lit(1)).alias("actions"),
        *(F.count_if(F.col("kind") == k).alias(f"{k}s") for k in ("click", "order", "pay")),
    )
    first, last = (split_plain(F.col(f"{end}.line"), "_") for end in ("first", "last"))
    return found.select(
        "session_id", F.get(first, FIELDS["user_id"]).alias("user_id"),
        existing_time(F.col("first.time")).alias("started"), existing_time(F.col("last.time")).alias("ended"),
        "actions", "clicks", "orders", "pays",
        F.get(first, FIELDS["page"]).alias("entry_page"), F.get(last, FIELDS["page"]).alias("exit_page"),
    )


def page_conversion(lines: DataFrame) -> DataFrame:
    """Moves between pages within sessions, and their share of the visits to the first page.

    Lines of a session on the same page that follow each other are one visit.
    """
    rows = visit_fields(lines, "session_id", "page", "time").withColumn("hour", F.substring("time", 1, HOUR))
    visits = last_value_before(rows, ["session_id"], "hour", ["time", "line"], "page", "from_page") \
        .where(F.col("from_page").isNull() | (F.col("from_page") != F.col("page")))
    moves = visits.groupBy("from_page", F.col("page").alias("to_page")).agg(F.count(F.lit(1)).alias("moves"))
    per_page = moves.groupBy(F.col("to_page").alias("from_page")).agg(F.sum("moves").alias("from_visits"))
    return moves.join(per_page, "from_page").select(
        "from_page", "to_page", "moves", "from_visits", (F.col("moves") / F.col("from_visits")).alias("rate"))


def category_funnel(lines: DataFrame) -> DataFrame:
    """Per category: sessions that clicked on it, then ordered from it, then paid for it.

    Each step looks for the first matching action at or after the one before it,
    so a session is held as one row for each category and step.
    """
    rows = visit_fields(lines, "session_id", "time", "click", "orders", "pays")
    kind = _kind(F.col("click"), F.col("orders"), F.col("pays"))
    categories = F.when(kind == "click", F.array("click")).when(kind == "order", split_tokens("orders", ",")).when(kind == "pay", split_tokens("pays", ","))
    # Repeated actions add nothing: one row for each second.
    events = rows.select("session_id", "time", kind.alias("kind"), F.explode(categories).alias("category")).distinct()
    key = ["session_id", "category"]

    def first_after(step: str, before: DataFrame) -> DataFrame:
        found = events.where(F.col("kind") == step).drop("kind").join(before.withColumnRenamed("time", "_since"), key)
        return found.where(F.col("time") >= F.col("_since")).groupBy(*key).agg(F.min("time").alias("time"))

    clicked = events.where(F.col("kind") == "click").groupBy(*key).agg(F.min("time").alias("time"))
    ordered = first_after("order", clicked)
    paid = first_after("pay", ordered)
    steps = [("clicked", clicked), ("ordered", ordered), ("paid", paid)]
    reached = None
    for name, sessions in steps:
        row = sessions.groupBy("category").agg(*(F.count(F.lit(1) if n == name else F.lit(None)).alias(n) for n, _ in steps))
        reached = row if reached is None else reached.unionByName(row)
    counts = reached.groupBy("category").agg(*(F.sum(n).alias(n) for n, _ in steps))
    return counts.select("category", "clicked", "ordered", "paid", (F.col("ordered") / F.col("clicked")).alias("order_rate"),
                         F.try_divide("paid", "ordered").alias("pay_rate"))


def visitor_retention(lines: DataFrame) -> DataFrame:
    """Of the users first seen on each day, how many are active on each later day.

    A user is held as the set of their days, which is built within each task
    and can't grow beyond the days of the log.
    """
    rows = visit_fields(lines, "day", "user_id").select("user_id", existing_date(F.col("day")).alias("day")).where(F.col("day").isNotNull())
    users = rows.groupBy("user_id").agg(F.collect_set("day").alias("days")).select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    active = users.groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_number")).agg(F.count(F.lit(1)).alias("active_users"))
    cohort = F.max(F.when(F.col("day_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return active.withColumn("cohort_users", cohort).select(
        "cohort_day", "day_number", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("rate"))


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products of the same order, with the lift over chance.

    Equal baskets are counted first, so a popular basket is taken apart once.
    A product paired with itself gives the number of its orders.
    """
    baskets = visit_fields(lines, "order_products").select(products(F.col("order_products")).alias("items")) \
        .where(F.size("items") > 0).groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    pairs = baskets.select("items", "n", F.posexplode("items").alias("at", "product_a")) \
        .select("n", "product_a", F.explode(F.slice("items", F.col("at") + 1, F.size("items"))).alias("product_b")) \
        .groupBy("product_a", "product_b").agg(F.sum("n").alias("orders"))
    single = pairs.where("product_a = product_b")
    orders_a, orders_b = (single.select(F.col("product_a").alias(f"product_{x}"), F.col("orders").alias(f"orders_{x}")) for x in "ab")
    total = baskets.agg(F.sum("n")).scalar()
    return pairs.where("product_a != product_b").join(orders_a, "product_a").join(orders_b, "product_b").select(
        "product_a", "product_b", "orders", "orders_a", "orders_b",
        (F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def search_success(lines: DataFrame) -> DataFrame:
    """Per searched keyword: how many searches led to a click or an order, and the category clicked most.

    A click or an order belongs to its session's last search before it.  Equal lines count once.
    A search is known by its keyword and 96 bits of hashes of its line, as whole lines would be moved again and again.
    """
    rows = visit_fields(lines, "session_id", "time", "keyword", "click", "orders")
    searched = F.col("keyword") != NO_LIST
    clicked = ~searched & (F.col("click") != NO_CLICK)
    ordered = ~searched & ~clicked & (F.col("orders") != NO_LIST)
    rows = rows.select(
        "session_id", F.substring("time", 1, HOUR).alias("hour"), "time", "line",
        F.when(searched, F.struct("keyword", F.xxhash64("line").alias("long_hash"), F.hash("line").alias("short_hash"))).alias("search"),
        F.when(clicked, F.col("click")).alias("category"), ordered.alias("ordered"))
    after = last_value_before(rows, ["session_id"], "hour", ["time", "line"], "search", "of", once=True) \
        .withColumn("search", F.coalesce("search", "of")).where(F.col("search").isNotNull())
    # One row for each search and category; a search stands for itself, too.
    # Most of what follows a search is in one task already, so rows are combined there first.
    events = after.groupBy("session_id", "hour", "search", "category").agg(F.count("category").alias("clicks"), F.max("ordered").alias("ordered")) \
        .repartition("search").groupBy("search", "category").agg(F.sum("clicks").alias("clicks"), F.max("ordered").alias("ordered"))
    # The first row of a search tells what the whole search led to.
    search = Window.partitionBy("search")
    first = F.row_number().over(search.orderBy("category")) == 1
    told = events.select(
        F.col("search.keyword").alias("keyword"), "category", "clicks", first.alias("first"),
        (F.sum("clicks").over(search) > 0).alias("clicked"), F.max("ordered").over(search).alias("ordered"))
    wanted = told.groupBy("keyword", "category").agg(
        F.count_if("first").alias("searches"), F.count_if(F.col("first") & F.col("clicked")).alias("clicked"),
        F.count_if(F.col("first") & F.col("ordered")).alias("ordered"), F.sum("clicks").alias("clicks"))
    most = F.min(F.when(F.col("category").isNotNull(), F.struct(-F.col("clicks"), "category")))
    return wanted.groupBy("keyword").agg(*(F.sum(c).alias(c) for c in ("searches", "clicked", "ordered")), most.getField("category").alias("top_category")) \
        .select("keyword", "searches", "clicked", "ordered", (F.col("clicked") / F.col("searches")).alias("click_rate"), "top_category")


def unpaid_orders(lines: DataFrame) -> DataFrame:
    """Per user and product: the orders since the user last paid for that product.

    Equal lines count once; a payment settles orders up to its own time.
    """
    rows = visit_fields(lines.select("line").distinct(), "user_id", "time", "order_products", "pay_products", min_fields=12) \
        .where(existing_time(F.col("time")).isNotNull())

    def items(column: str) -> DataFrame:
        return rows.select("user_id", "time", F.explode(products(F.col(column))).alias("product"))

    paid = items("pay_products").groupBy("user_id", "product").agg(F.max("time").alias("paid"))
    ordered = items("order_products").groupBy("user_id", "product", "time").agg(F.count(F.lit(1)).alias("n"))
    return ordered.join(paid, ["user_id", "product"], "left").where(F.col("paid").isNull() | (F.col("time") > F.col("paid"))) \
        .groupBy("user_id", "product").agg(F.sum("n").alias("open_orders"), existing_time(F.min("time")).alias("waiting_since"))


# ---- runners over a folder of tables ---------------------------------------

def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "visit_log")


def session_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each visitor session of ``visit_log``."""
    return session_summary(_log(spark, folder))


def page_conversion_job(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between pages in the sessions of ``visit_log``."""
    return page_conversion(_log(spark, folder))


def category_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions that clicked, then ordered, then paid, for each category of ``visit_log``."""
    return category_funnel(_log(spark, folder))


def visitor_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """Users of ``visit_log`` who come back, by the day they were first seen."""
    return visitor_retention(_log(spark, folder))


def products_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products ordered together in ``visit_log``."""
    return products_bought_together(_log(spark, folder))


def search_success_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the searches in ``visit_log`` led to."""
    return search_success(_log(spark, folder))


def unpaid_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Products ordered but not paid for since, over ``visit_log``."""
    return unpaid_orders(_log(spark, folder))


# ---- SQL statements of the results -----------------------------------------

def _lines_sql(table: str = "visit_log", fields: int = 11) -> str:
    return f"""
split AS (SELECT line, {duck_split('line', '_')} AS f FROM {table}),
v AS (SELECT line, f[1] AS day, f[2] AS user_id, f[3] AS session_id, f[4] AS page, f[5] AS time, f[6] AS keyword,
             f[7] AS click, f[9] AS orders, f[10] AS order_products, f[11] AS pays, f[12] AS pay_products
      FROM split WHERE len(f) >= {fields})"""


_TIMED_SQL = """
timed AS (SELECT *, try_strptime(time, '%Y-%m-%d %H:%M:%S') AS ts FROM v
          WHERE regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            AND try_strptime(time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"""

TIMED_LINES_SQL = f"{_lines_sql()}, {_TIMED_SQL}"

SESSION_SUMMARY_SQL = f"""WITH {TIMED_LINES_SQL}
SELECT session_id, arg_min(user_id, (ts, line)) AS user_id, min(ts) AS started, max(ts) AS ended, count(*)::BIGINT AS actions,
       count(*) FILTER (click <> '-1')::BIGINT AS clicks,
       count(*) FILTER (click = '-1' AND orders <> 'null')::BIGINT AS orders,
       count(*) FILTER (click = '-1' AND orders = 'null' AND pays <> 'null')::BIGINT AS pays,
       arg_min(page, (ts, line)) AS entry_page, arg_max(page, (ts, line)) AS exit_page
FROM timed GROUP BY session_id"""

PAGE_CONVERSION_SQL = f"""WITH {_lines_sql()},
o AS (SELECT session_id, page, lag(page) OVER (PARTITION BY session_id ORDER BY time, line) AS from_page FROM v),
s AS (SELECT * FROM o WHERE from_page IS NULL OR from_page <> page),
n AS (SELECT page, count(*)::BIGINT AS from_visits FROM s GROUP BY page)
SELECT s.from_page, s.page AS to_page, count(*)::BIGINT AS moves, any_value(n.from_visits) AS from_visits,
       count(*) / any_value(n.from_visits) AS rate
FROM s JOIN n ON s.from_page = n.page GROUP BY 1, 2"""

_KINDS_SQL = f"""
e AS (SELECT session_id, time, 'click' AS kind, click AS category FROM v WHERE click <> '-1'
      UNION SELECT session_id, time, 'order', unnest({duck_split('orders', ',')}) FROM v WHERE click = '-1' AND orders <> 'null'
      UNION SELECT session_id, time, 'pay', unnest({duck_split('pays', ',')}) FROM v WHERE click = '-1' AND orders = 'null' AND pays <> 'null')"""

CATEGORY_FUNNEL_SQL = f"""WITH {_lines_sql()}, {_KINDS_SQL},
c AS (SELECT session_id, category, min(time) AS time FROM e WHERE kind = 'click' GROUP BY 1, 2),
o AS (SELECT session_id, category, min(e.time) AS time FROM e JOIN c USING (session_id, category) WHERE kind = 'order' AND e.time >= c.time GROUP BY 1, 2),
p AS (SELECT session_id, category, min(e.time) AS time FROM e JOIN o USING (session_id, category) WHERE kind = 'pay' AND e.time >= o.time GROUP BY 1, 2)
SELECT category, count(*)::BIGINT AS clicked, count(o.time)::BIGINT AS ordered, count(p.time)::BIGINT AS paid,
       count(o.time) / count(*) AS order_rate, CASE WHEN count(o.time) > 0 THEN count(p.time) / count(o.time) END AS pay_rate
FROM c LEFT JOIN o USING (session_id, category) LEFT JOIN p USING (session_id, category) GROUP BY category"""

VISITOR_RETENTION_SQL = f"""WITH {_lines_sql()},
d AS (SELECT DISTINCT user_id, try_strptime(day, '%Y-%m-%d')::DATE AS day FROM v
      WHERE regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(day, '%Y-%m-%d') IS NOT NULL),
c AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY 1),
n AS (SELECT cohort_day, count(*)::BIGINT AS cohort_users FROM c GROUP BY 1)
SELECT cohort_day, (day - cohort_day)::INTEGER AS day_number, any_value(cohort_users) AS cohort_users,
       count(*)::BIGINT AS active_users, count(*) / any_value(cohort_users) AS rate
FROM d JOIN c USING (user_id) JOIN n USING (cohort_day) GROUP BY 1, 2"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {_lines_sql()},
b AS (SELECT row_number() OVER () AS id, list_distinct(string_split(order_products, ',')) AS items FROM v WHERE order_products <> 'null'),
p AS (SELECT id, product FROM (SELECT id, unnest(items) AS product FROM b) WHERE product <> ''),
n AS (SELECT product, count(*) AS orders FROM p GROUP BY 1),
t AS (SELECT count(DISTINCT id) AS orders FROM p)
SELECT x.product AS product_a, y.product AS product_b, count(*)::BIGINT AS orders, any_value(a.orders)::BIGINT AS orders_a,
       any_value(c.orders)::BIGINT AS orders_b, count(*)::DOUBLE * any_value(t.orders) / (any_value(a.orders)::DOUBLE * any_value(c.orders)) AS lift
FROM p x JOIN p y ON x.id = y.id AND x.product < y.product JOIN n a ON a.product = x.product JOIN n c ON c.product = y.product, t
GROUP BY 1, 2"""

SEARCH_SUCCESS_SQL = f"""WITH once AS (SELECT DISTINCT line FROM visit_log), {_lines_sql('once')},
o AS (SELECT *, CASE WHEN keyword <> 'null' THEN {{'k': keyword, 'l': line}} END AS search FROM v),
s AS (SELECT *, coalesce(search, last_value(search IGNORE NULLS) OVER (PARTITION BY session_id ORDER BY time, line ROWS UNBOUNDED PRECEDING)) AS of FROM o),
k AS (SELECT of, count(*) FILTER (search IS NULL AND click <> '-1') AS c, count(*) FILTER (search IS NULL AND click = '-1' AND orders <> 'null') AS o
      FROM s WHERE of IS NOT NULL GROUP BY of),
w AS (SELECT of.k AS keyword, click, count(*) AS n FROM s WHERE of IS NOT NULL AND search IS NULL AND click <> '-1' GROUP BY 1, 2),
t AS (SELECT keyword, first(click ORDER BY n DESC, click) AS top_category FROM w GROUP BY 1)
SELECT of.k AS keyword, count(*)::BIGINT AS searches, count(*) FILTER (c > 0)::BIGINT AS clicked, count(*) FILTER (o > 0)::BIGINT AS ordered,
       count(*) FILTER (c > 0) / count(*) AS click_rate, any_value(top_category) AS top_category
FROM k LEFT JOIN t ON t.keyword = k.of.k GROUP BY 1"""

UNPAID_ORDERS_SQL = f"""WITH once AS (SELECT DISTINCT line FROM visit_log), {_lines_sql('once', 12)}, {_TIMED_SQL},
o AS (SELECT user_id, ts, unnest(list_distinct(string_split(order_products, ','))) AS product FROM timed WHERE order_products <> 'null'),
p AS (SELECT user_id, ts, unnest(list_distinct(string_split(pay_products, ','))) AS product FROM timed WHERE pay_products <> 'null'),
l AS (SELECT user_id, product, max(ts) AS paid FROM p GROUP BY 1, 2)
SELECT user_id, product, count(*)::BIGINT AS open_orders, min(ts) AS waiting_since
FROM o LEFT JOIN l USING (user_id, product) WHERE product <> '' AND (paid IS NULL OR ts > paid) GROUP BY 1, 2"""
