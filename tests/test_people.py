"""Mean salaries of names with many different salaries."""

import pytest

from adlytics.plans.people import salary_mean_by_name


def test_mean_of_many_salaries_missing_names_and_missing_salaries(spark):
    rows = [("ann", n) for n in range(2000)] + [("ann", None), ("bob", None), (None, 3), (None, 3), (None, 9)]
    means = {r["name"]: r["mean"] for r in salary_mean_by_name(spark.createDataFrame(rows, "name string, salary bigint")).collect()}
    assert means == {"ann": pytest.approx(999.5), "bob": None, None: pytest.approx(5.0)}
