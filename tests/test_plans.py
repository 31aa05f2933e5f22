"""Plan shapes and layout independence of the batch jobs."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from adlytics.plans import actions, ads, billing, candy, fire, people, segments, visits, words
from adlytics.streaming import jobs
from tests.oracle import spark_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "AggregateInPandas", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")
# Jobs that call Python by design: the aggregate registered for SQL.
PYTHON_BY_DESIGN = {"salary_mean_by_name_job"}


def _runners():
    return [
        pytest.param(getattr(module, name), id=name)
        for module in (actions, ads, billing, words, candy, fire, people, segments, visits)
        for name in sorted(dir(module))
        if name.endswith("_job")
    ]


@pytest.mark.parametrize("job", _runners())
def test_batch_plans_stay_in_the_jvm_and_never_window_unbounded_input(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    if job.__name__ not in PYTHON_BY_DESIGN:
        assert not any(node in plan for node in PYTHON_NODES), plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if re.search(r"\bWindow \[", line) and "windowspecdefinition(" in line:
            partitioned = not re.search(r"windowspecdefinition\((\w+#\d+ (ASC|DESC)|specifiedwindowframe)", line)
            # An unpartitioned window may only see rows already bounded: by a limit,
            # or one row per partition (the offsets of range-partitioned numbering).
            below = "\n".join(lines[i + 1:i + 8])
            bounded = ("TakeOrderedAndProject" in below or "GlobalLimit" in below
                       or "HashAggregate(keys=[_part" in below)
            assert partitioned or bounded, line


@pytest.mark.parametrize(
    "transform, table",
    [
        (actions.top_categories, "visit_log"),
        (lambda df: actions.category_action_counts(df, independent=True), "visit_log"),
        (ads.top_ads_by_area, "ad_click_file"),
        (lambda df: ads.daily_counts(ads.file_clicks(df)), "ad_click_file"),
        (words.word_count, "text_lines"),
        (words.drop_header_lines, "text_lines"),
        (candy.top_colors_by_state, "candy_counts"),
        (candy.group_values, "candy_counts"),
    ],
)
def test_results_do_not_depend_on_partitioning(spark, medium, transform, table):
    df = spark.read.parquet(f"{medium}/{table}.parquet")
    one = Counter(spark_rows(transform(df.repartition(1)))[1])
    many = Counter(spark_rows(transform(df.repartition(13)))[1])
    assert one == many and one
