from __future__ import annotations

import pytest

from adlytics.plans import actions
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job, sql",
    [
        (actions.top_categories_job, actions.TOP_CATEGORIES_SQL),
        (actions.top_categories_independent_job, actions.TOP_CATEGORIES_INDEPENDENT_SQL),
        (actions.category_action_counts_job, actions.CATEGORY_ACTION_COUNTS_SQL),
        (actions.top_sessions_job, actions.TOP_SESSIONS_SQL),
        (actions.search_text_job, actions.SEARCH_TEXT_SQL),
        (actions.distinct_rows_job, actions.DISTINCT_ROWS_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, which, job, sql):
    medium = f"{data_root}/{which}"
    assert assert_same(job(spark, medium), medium, sql) > 0


def test_parse_matches_sql_and_quarantines(spark, medium, scratch):
    lines = spark.read.parquet(f"{medium}/visit_log.parquet")
    result = actions.parse_user_actions_with_rejects(lines, f"{scratch}/parsed")
    assert_same(result.accepted, medium, actions.PARSE_USER_ACTIONS_SQL)
    assert result.accepted_rows + result.rejected_rows == lines.count()
    assert result.rejected.count() == result.rejected_rows > 0


def _lines(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "line string")


def _line(click="-1", orders="null", pays="null", session="s1"):
    return "_".join(["2026-03-02", "7", session, "1", "2026-03-02 00:00:00", "null",
                     click, "1", orders, "null", pays, "null", "3"])


def test_else_if_and_independent_rules(spark):
    lines = _lines(spark, [_line(click="7", orders="7,8"), _line(orders="3,3"), "short_line", ""])
    else_if = {r.category: (r.clicks, r.orders, r.pays)
               for r in actions.category_action_counts(lines).collect()}
    assert else_if == {"7": (1, 0, 0), "3": (0, 2, 0)}
    both = {r.category: (r.clicks, r.orders, r.pays)
            for r in actions.category_action_counts(lines, independent=True).collect()}
    assert both == {"7": (1, 1, 0), "8": (0, 1, 0), "3": (0, 2, 0)}


def test_top_category_without_clicks_has_no_sessions(spark):
    lines = _lines(spark, [_line(orders="5"), _line(click="6", session="a")])
    rows = actions.top_sessions(lines).collect()
    assert [(r.category, r.session_id, r.clicks, r.rank) for r in rows] == [("6", "a", 1, 1)]


def test_trailing_empty_fields_are_dropped(spark):
    # 11 fields followed by empty ones: still valid; 10 fields plus empties: invalid.
    eleven = "_".join(["d", "u", "s", "p", "t", "k", "4", "x", "null", "y", "null"]) + "___"
    ten = "_".join(["d", "u", "s", "p", "t", "k", "4", "x", "null", "y"]) + "____"
    rows = actions.parse_user_actions(_lines(spark, [eleven, ten])).collect()
    assert [(r.session_id, r.click_category) for r in rows] == [("s", "4")]


def test_sample_depends_only_on_the_rows(spark, medium, scratch):
    lines = spark.read.parquet(f"{medium}/visit_log.parquet")
    lines.repartition(7).write.parquet(f"{scratch}/visit_log.parquet")
    one, other = (sorted(r.line for r in actions.sample_rows_job(spark, folder).collect()) for folder in (medium, scratch))
    assert one == other
    n = lines.count()
    assert abs(len(one) - 0.4 * n) <= 4 * (n * 0.4 * 0.6) ** 0.5


def test_sample_splits_a_large_group_of_copies(spark):
    rows = [("same line",)] * 3000 + [(f"line {i}",) for i in range(6000)]
    lines = spark.createDataFrame(rows, "line string")
    sample = sorted(r.line for r in actions.sample_rows(lines, block=100).collect())
    assert sample == sorted(r.line for r in actions.sample_rows(lines).collect())
    for kept, n in ((len(sample), 9000), (sample.count("same line"), 3000)):
        assert abs(kept - 0.4 * n) <= 4 * (n * 0.4 * 0.6) ** 0.5
    assert actions.sample_rows(lines, fraction=1.0, block=7).count() == 9000


def test_top_sessions_parses_the_log_once(spark, medium):
    df = actions.top_sessions_job(spark, medium)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    # The log was read once, by the job that wrote the per-session counts.
    assert "visit_log" not in plan


def test_search_empty_query_matches_everything(spark):
    lines = _lines(spark, ["a", "", "café"])
    assert actions.search_text(lines, "").count() == 3
    assert actions.search_text(lines, "Café").count() == 0


def test_stacked_counts_add_up_to_the_counts_of_each_category(spark, medium):
    lines = spark.read.parquet(f"{medium}/visit_log.parquet")
    names = ["clicks", "orders", "pays"]
    rows = actions.stacked_action_counts(lines).collect()
    assert all(sum(r[n] > 0 for n in names) == 1 for r in rows)
    for total in actions.category_action_counts(lines, independent=True).collect():
        own = [r for r in rows if r.category == total.category]
        assert len(own) == sum(total[n] > 0 for n in names)
        assert [sum(r[n] for r in own) for n in names] == [total[n] for n in names]
