from __future__ import annotations

from adlytics.session import checkpoint_root, new_work_dir


def test_work_dirs_are_fresh_and_below_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
