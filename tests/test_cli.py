from __future__ import annotations

from adlytics.__main__ import jobs, main


def test_every_runner_is_listed():
    names = jobs()
    assert {"top_categories", "word_count", "ad_blacklist", "sliding_ad_count"} <= set(names)


def test_runs_a_job_to_parquet(spark, small, scratch):
    assert main(["top_categories", small, f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() == 10


def test_rejects_a_malformed_setting(small):
    import pytest

    with pytest.raises(SystemExit):
        main(["word_count", small, "--show", "1", "--conf", "no-equals-sign"])
