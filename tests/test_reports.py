from __future__ import annotations

import pytest

from adlytics.functions.udfs import register_mean
from adlytics.plans import candy, people, words
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job, sql",
    [
        (words.split_tokens_job, words.SPLIT_TOKENS_SQL),
        (words.word_count_job, words.WORD_COUNT_SQL),
        (words.word_frequency_map_job, words.WORD_FREQUENCY_MAP_SQL),
        (words.group_by_initial_job, words.GROUP_BY_INITIAL_SQL),
        (words.whole_files_job, words.WHOLE_FILES_SQL),
        (words.drop_header_lines_job, words.DROP_HEADER_LINES_SQL),
        (candy.top_colors_by_state_job, candy.TOP_COLORS_BY_STATE_SQL),
        (candy.color_count_report_job, candy.COLOR_COUNT_REPORT_SQL),
        (candy.color_count_report_state_job, candy.COLOR_COUNT_REPORT_STATE_SQL),
        (candy.sum_by_key_job, candy.SUM_BY_KEY_SQL),
        (candy.sum_count_by_key_job, candy.SUM_COUNT_BY_KEY_SQL),
        (candy.int_mean_by_key_job, candy.INT_MEAN_BY_KEY_SQL),
        (candy.group_values_job, candy.GROUP_VALUES_SQL),
        (candy.project_expr_job, candy.PROJECT_EXPR_SQL),
        (candy.filter_rows_job, candy.FILTER_ROWS_SQL),
        (candy.observe_sum_job, candy.OBSERVE_SUM_SQL),
        (people.conform_people_job, people.CONFORM_PEOPLE_SQL),
        (people.people_sql_view_job, people.PEOPLE_SQL_VIEW_SQL),
        (people.take_first_job, people.TAKE_FIRST_SQL),
        (people.join_inner_job, people.JOIN_INNER_SQL),
        (people.join_left_job, people.JOIN_LEFT_SQL),
        (people.cogroup_job, people.COGROUP_SQL),
        (people.broadcast_lookup_job, people.BROADCAST_LOOKUP_SQL),
        (people.udf_prefix_job, people.UDF_PREFIX_SQL),
        (people.salary_mean_job, people.SALARY_MEAN_SQL),
        (people.salary_totals_job, people.SALARY_TOTALS_SQL),
        (people.salary_mean_by_name_job, people.SALARY_MEAN_BY_NAME_SQL),
    ],
)
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_sql(spark, data_root, which, job, sql):
    folder = f"{data_root}/sf0.01" if which == "medium" else f"{data_root}/odd"
    assert_same(job(spark, folder), folder, sql)


def test_total_is_reported_with_the_rows(spark, scratch):
    rows = spark.createDataFrame([("CA", "red", 5), ("CA", "red", None), ("NV", None, 7)], "State string, Color string, Count int")
    for name, frame, total in (("some", rows, 12), ("none", rows.limit(0), 0)):
        written, found = candy.write_with_total(frame, f"{scratch}/{name}")
        assert (written.count(), found) == (frame.count(), total)


def test_registered_mean_takes_salaries(spark):
    register_mean(spark)
    rows = spark.sql("SELECT name, mean_of(salary, 1) AS mean FROM VALUES ('a', 1), ('a', 4), ('a', NULL), ('b', NULL) AS t(name, salary) GROUP BY name")
    assert {r.name: r.mean for r in rows.collect()} == {"a": 2.5, "b": None}


def test_conform_people_rejects_out_of_range_ages(spark, scratch):
    rows = [(1, "a", 240), (2, "b", None), (3, "c", 2**40), (4, "d", -(2**31))]
    users, rejects = people.write_conformed(spark.createDataFrame(rows, "id bigint, username string, age bigint"), scratch)
    assert sorted((tuple(r) for r in users.collect()), key=lambda t: t[0]) == \
        [(1, "a", 240), (2, "b", None), (4, "d", -(2**31))]
    assert [r.id for r in rejects.collect()] == [3]
    assert dict(users.dtypes)["age"] == "int"


def test_report_counts_its_groups(spark, medium):
    report = candy.color_count_report(spark.read.parquet(f"{medium}/candy_counts.parquet"))
    rows, groups = candy.report_with_group_count(report)
    assert groups == rows.count() == report.count() > 0
    totals = [r.Total for r in rows.collect()]
    assert totals == sorted(totals, reverse=True)
